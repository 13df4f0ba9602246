WITH RECURSIVE records AS (
    SELECT doc_id, lang, [doc_id::VARCHAR, source, lang, n_chars::VARCHAR] AS fields, text,
           -- CRC-32, one bit at a time, with its reversed polynomial 0xEDB88320.
           xor(list_reduce(
               flatten([[(ascii(digit) >> nth & 1)::BIGINT FOR nth IN range(8)]
                        FOR digit IN string_split(doc_id::VARCHAR, '')]),
               lambda crc, next: xor(crc >> 1, xor(crc & 1, next) * 3988292384), 4294967295), 4294967295) AS crc
    FROM documents
),
leaves AS (
    SELECT doc_id, dense_rank() OVER (ORDER BY lang NULLS FIRST) - 1 AS tree,
           row_number() OVER (PARTITION BY lang ORDER BY doc_id) - 1 AS place,
           count(*) OVER (PARTITION BY lang) AS nodes,
           [sha256(array_to_string([coalesce(strlen(field) || ':' || field, '-') FOR field IN fields || [own]], ''))
            FOR own IN [text, if(crc % 3 = 0,
                                 translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), text)]
           ] AS digests
    FROM records
),
-- Every document climbs level by level, first to its subroot and then, in tree -1, to the root.
climb AS (
    SELECT doc_id, tree, place, nodes, digests[1] AS node, digests[2] AS folded, '' AS siblings,
           NULL::VARCHAR AS subroot
    FROM leaves
    UNION ALL (
        WITH runs AS (
            SELECT tree, place // 8 AS parent, list(node ORDER BY place) AS run
            FROM (SELECT DISTINCT tree, place, node FROM climb WHERE nodes > 1)
            GROUP BY ALL
        ),
        steps AS (
            SELECT climb.*, parent, coalesce(array_to_string(run[:place % 8], ''), '') AS before,
                   coalesce(array_to_string(run[place % 8 + 2:], ''), '') AS after
            FROM climb JOIN runs ON runs.tree = climb.tree AND parent = place // 8
        )
        SELECT doc_id, tree, parent, (nodes + 7) // 8, sha256(before || node || after),
               sha256(before || folded || after), siblings || before || after, subroot
        FROM steps
        UNION ALL
        SELECT * FROM climb WHERE nodes = 1 AND EXISTS (FROM runs)
        UNION ALL
        SELECT doc_id, -1, tree, max(tree) OVER () + 1, node, folded, siblings, node
        FROM climb WHERE tree >= 0 AND NOT EXISTS (FROM runs)
    )
)
SELECT doc_id, digests[1] AS leaf, subroot, node AS root, sha256(siblings) AS proof_sha256, folded AS folded_root,
       folded = node AS verified
FROM climb JOIN leaves USING (doc_id)
WHERE climb.tree = -1 AND climb.nodes = 1
