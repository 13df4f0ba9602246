-- uses: matches
SELECT * FROM matches
