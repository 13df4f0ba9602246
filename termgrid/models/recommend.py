"""Item-to-item recommendations from implicit feedback (Deshpande and Karypis 2004).

The affinity of one item for another is the fraction of its users who also have the other item. The
affinity matrix is stored as two low-rank factors, computed in two passes over the users (Halko et al. 2011),
so item pairs are never enumerated. The result is exact when the catalogue size is well below the rank.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from termgrid.models.term_matrix import TermMatrix, once
from termgrid.models.vector_tables import (
    gram_matrix,
    greatest_products,
    random_vector,
    times,
    whitening,
)
from termgrid.storage.scratch import frees_intermediates


@frees_intermediates
def recommend(users: DataFrame, wanted: Column, k: int, rank: int = 64) -> DataFrame:
    """Train on all ``users`` and return the top ``k`` unseen items for each user matching ``wanted``.

    Each row is one user, with distinct items in ``terms`` and their positive weights in ``amounts``. The output
    replaces these two columns with ``rank`` and ``item``. An item's score is the weighted sum of the affinities
    of the user's items for it. Ties are broken in favour of the more popular item.
    """
    matrix = TermMatrix(users)
    random_projection = matrix.terms.withColumn(
        "vector", random_vector("term", rank, "pow(doc_freq, -0.5)")
    )
    sketch = matrix.store(matrix.sum_by_term(random_projection, rank))
    whitening_matrix = whitening(gram_matrix(once(sketch), "total", rank))
    target_factors = matrix.store(
        sketch.withColumn("vector", times("total", whitening_matrix)).drop("total")
    )
    source_factors = matrix.sum_by_term(target_factors, rank).withColumn(
        "vector", expr("transform(total, sum -> sum / doc_freq)")
    )

    user_vectors = (
        matrix.rows(source_factors.drop("total"), rank)
        .filter(wanted)
        .withColumnRenamed("terms", "excluded")
    )
    top_items = greatest_products(
        user_vectors, users.drop("terms", "amounts").columns, once(target_factors), k
    )
    return top_items.drop("product").withColumnRenamed("term", "item")
