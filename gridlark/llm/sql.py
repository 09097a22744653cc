"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH RECURSIVE lines AS (
    SELECT doc_id, md5(text) AS copy, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), split AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
           [CASE WHEN regexp_matches(word, '[0-9]|.@.|://') THEN '<*>' ELSE word END FOR word IN words] AS masked
    FROM lines
), shaped AS (
    SELECT doc_id, copy, line_no, len(words) || ' ' || array_to_string(masked[1:2], ' ') AS leaf,
           2 * len([word FOR word IN masked IF word <> '<*>']) >= len(words)
               OR regexp_matches(array_to_string(masked, ' '), '\p{L}') AS worded,
           CASE WHEN worded THEN masked ELSE words END AS shape,
           md5(array_to_string(shape, ' ')) AS shape_id
    FROM split WHERE len(words) > 0
), passes(shape_id, leaf, worded, shape, documents, template) AS (
    SELECT shape_id, leaf, worded, shape, count(DISTINCT copy), NULL::VARCHAR
    FROM shaped GROUP BY shape_id, leaf, worded, shape
    UNION ALL (
        WITH tokens AS (
            SELECT shape_id, leaf, worded, documents, unnest(shape) AS token, generate_subscripts(shape, 1) AS place
            FROM passes WHERE template IS NULL
        ), voted AS (
            SELECT *, sum(documents) OVER (PARTITION BY leaf, place, token) AS votes FROM tokens
        ), cores AS (
            SELECT shape_id, leaf, worded, documents, list({'token': token, 'votes': votes} ORDER BY place) AS cells,
                   list(votes ORDER BY votes) FILTER (token <> '<*>') AS ranked,
                   CASE WHEN worded THEN greatest(3 * count(*) // 10, 1) ELSE 0 END AS spare
            FROM voted GROUP BY shape_id, leaf, worded, documents
        ), proposed AS (
            SELECT *, [CASE WHEN core < 3 OR it.votes >= 3 AND 2 * it.votes > core THEN it.token ELSE '<*>' END
                       FOR it IN cells] AS proposal
            FROM (SELECT *, ranked[least(spare + 1, len(ranked))] AS core FROM cores)
        )
        SELECT shape_id, leaf, worded, [it.token FOR it IN cells], documents,
               CASE WHEN settled THEN array_to_string(proposal, ' ') END
        FROM (SELECT *, sum(documents) OVER (PARTITION BY proposal) >= 3 AS settled FROM proposed)
        QUALIFY bool_or(settled) OVER (PARTITION BY leaf)
    )
), templates AS (
    SELECT shape_id, template FROM passes WHERE template IS NOT NULL
), dropped AS (
    SELECT doc_id, line_no, true AS gone FROM shaped JOIN templates USING (shape_id)
    QUALIFY count(DISTINCT copy) OVER (PARTITION BY template) >= 3
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), '') AS text,
           count(*) AS n_lines, count(gone) AS n_dropped
    FROM lines LEFT JOIN dropped USING (doc_id, line_no) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0)::INT AS n_lines, coalesce(n_dropped, 0)::INT AS n_dropped
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS common
          FROM shingles l JOIN shingles r USING (shingle) GROUP BY ALL)
    JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
    WHERE 100 * common >= 80 * (l.n_shingles + r.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

TOP_INNER_PRODUCT_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, offered.vec_id, list_dot_product(asked.steps, offered.steps)::BIGINT AS score
    FROM vectors asked JOIN vectors offered ON asked.vec_id <> offered.vec_id WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""
