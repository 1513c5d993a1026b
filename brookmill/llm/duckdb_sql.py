"""DuckDB reference SQL for the corpus queries, covering either the full result or its exactly computable columns."""

TOP_K_INNER_PRODUCTS = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS components FROM embeddings
        WHERE len([1 FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0),
    scores AS (
        SELECT query.vec_id AS query_id, other.vec_id,
               coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.components, other.components)]), 0) score
        FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id WHERE query.vec_id % 20 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id,
           score::BIGINT AS score
    FROM scores QUALIFY rank <= 20
"""

EXACT_DUPLICATE_GROUPS = """
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
           sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""

WORDS_PER_DOCUMENT_AND_SOURCE = r"""
    SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
    FROM (SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) size FROM documents)
"""

MATCHING_URL_RULES = """
    WITH addresses AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages)
    SELECT page_id, translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, part.path,
           CASE WHEN ends_with('.' || host, '.example.net') AND starts_with(part.path, '/en/') THEN 'example.net/en/'
                WHEN ends_with('.' || host, '.example.com') AND starts_with(part.path, '/de/') THEN 'example.com/de/'
                WHEN ends_with('.' || host, '.org') AND starts_with(part.path, '/fr/') THEN 'org/fr/'
                WHEN ends_with('.' || host, '.net') AND starts_with(part.path, '/') THEN 'net/' END AS rule
    FROM addresses
"""
