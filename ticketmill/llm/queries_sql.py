"""DuckDB SQL reference implementations of the two deduplication queries, using all-pairs comparison."""

_REACHABILITY_CTE = """
    reached(id, root) AS (
        SELECT id, id FROM items UNION SELECT links.other, root FROM reached JOIN links USING (id) WHERE root < other
    ),
    components AS (SELECT id, min(root) AS component_id FROM reached GROUP BY id),
    degrees AS (SELECT id, count(other) AS n_links FROM items LEFT JOIN links USING (id) GROUP BY id)"""

JOIN_SIMILAR_DOCUMENTS = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id AS id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    items AS MATERIALIZED (
        SELECT id, list_distinct(list_transform(
            range(greatest(len(words) - 3, least(len(words), 1))),
            lambda place: array_to_string(words[place + 1:place + 4], ' ')
        )) AS shingles
        FROM split
    ),
    entries AS MATERIALIZED (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM items),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS other FROM entries a JOIN entries b USING (shingle) WHERE a.id <> b.id
        GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
    ),
    {_REACHABILITY_CTE}
    SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, n_links
    FROM items JOIN components USING (id) JOIN degrees USING (id)
"""

FIND_DUPLICATE_EMBEDDINGS = f"""
    WITH RECURSIVE items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
    usable AS MATERIALIZED (
        SELECT * FROM items
        WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
            AND len(list_filter(vector, lambda x: x <> 0)) > 0
    ),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS other
        FROM usable a JOIN usable b ON a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
    ),
    {_REACHABILITY_CTE}
    SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM components JOIN degrees USING (id)
"""
