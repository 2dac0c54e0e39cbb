"""DuckDB equivalents of the queries expressible in SQL, run on views named after the tables."""

# Computes the metrics and base rules of ``queries.quality_rule_verdicts``.
BASE_RULES_SQL = r"""
WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [x FOR x IN string_split(body, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), covered AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM windows
    QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n FROM covered GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

# Expected output of ``queries.near_duplicate_embeddings`` when its index has perfect recall.
EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.95 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
"""

# Expected output of ``queries.build_trie_nodes`` for ``members (conv_id)`` and their ``turns``.
TRIE_NODES_SQL = """
WITH paths AS (
    SELECT conv_id, coalesce(path, []) AS path
    FROM members LEFT JOIN (
        SELECT conv_id, list([role, text] ORDER BY turn NULLS FIRST, role, text) AS path
        FROM (SELECT conv_id, turn, ifnull(role, '') AS role, ifnull(text, '') AS text FROM turns)
        GROUP BY conv_id
    ) USING (conv_id)
), prefixes AS (
    SELECT
        path[:depth] AS prefix,
        min(conv_id) AS conv_id,
        count(*) AS n_convs,
        string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (len(path) = depth) AS ends
    FROM (SELECT *, unnest(range(len(path) + 1)) AS depth FROM paths)
    GROUP BY prefix
), parents AS (
    SELECT prefix[:len(prefix) - 1] AS parent, count(*) AS n
    FROM prefixes WHERE len(prefix) > 0 GROUP BY parent
), nodes AS (
    SELECT prefixes.*, coalesce(n, 0) AS n_children
    FROM prefixes LEFT JOIN parents ON prefix = parent
), subtrees AS (
    SELECT
        prefix[:depth] AS top,
        count_if(n_children = 0) AS n_leaves,
        sum((n_convs - 1) * coalesce(length(prefix[-1][2]), 0)) AS saved
    FROM (SELECT *, unnest(range(len(prefix) + 1)) AS depth FROM nodes)
    GROUP BY top
)
SELECT
    node.conv_id,
    len(node.prefix) AS depth,
    parent.conv_id AS parent_conv_id,
    node.n_convs,
    node.n_children,
    n_leaves::BIGINT AS n_leaves,
    saved::BIGINT AS saved_tokens,
    sha256(coalesce(node.ends, '')) AS ends_sha256
FROM nodes node
JOIN subtrees ON top = node.prefix
LEFT JOIN nodes parent
    ON parent.prefix = CASE WHEN len(node.prefix) > 0 THEN node.prefix[:len(node.prefix) - 1] END
"""

# Expected output of ``queries.phrase_collocations``.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT
            coalesce(lang, 'und') AS lang,
            unnest(regexp_split_to_array(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[.,;:!?\x0A-\x0D]'
            )) AS piece
        FROM documents
    )
), counts AS MATERIALIZED (
    SELECT lang, gram, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i + 1:i + n] FOR i IN range(len(words) - n + 1)]) AS gram
        FROM (SELECT *, unnest([1, 2, 3]) AS n FROM pieces)
    )
    GROUP BY lang, gram
), candidates AS (
    SELECT lang, gram, f AS a FROM counts WHERE len(gram) > 1 AND f >= 10
), inside AS (
    SELECT lang, unnest([gram[:2], gram[2:]]) AS gram, a FROM candidates WHERE len(gram) = 3
), cuts AS (
    SELECT *, unnest(range(1, len(gram))) AS k
    FROM candidates c
    WHERE NOT EXISTS (
        FROM inside i WHERE i.lang = c.lang AND i.gram = c.gram AND 100 * i.a >= 50 * c.a
    )
), scored AS (
    SELECT
        cuts.lang, array_to_string(cuts.gram, ' ') AS phrase, a, head.f AS l, rest.f AS r,
        (1000000::HUGEINT * a * a // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.gram = cuts.gram[:k]
    JOIN counts rest ON rest.lang = cuts.lang AND rest.gram = cuts.gram[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.gram ORDER BY score, k) = 1
)
SELECT
    lang,
    row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(gram) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
