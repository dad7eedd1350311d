"""DuckDB queries for the corpus reports, limited to the columns that don't depend on a trained model."""

EXACT_COPIES = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
           sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

URL_RULE_MATCHES = """
    WITH rules(host, path) AS (
        VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
    ), urls AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts FROM pages
    ), parsed AS (
        SELECT page_id, parts.path AS path,
               translate(parts.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM urls
    )
    SELECT page_id, p.host, p.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule
    FROM parsed p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    GROUP BY ALL"""

_TERMS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAPS = f"""
    WITH docs AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_TERMS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
    windows AS (
        SELECT item_id, width,
               unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
        FROM items WHERE width > 0
    ), passages AS (
        SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
               unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
        FROM docs, (SELECT DISTINCT width FROM windows)
    ), hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
        FROM passages JOIN windows USING (phrase)
    )
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

BEST_DOCUMENTS = f"""
    WITH counts AS (
        SELECT doc_id, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY doc_id))::BIGINT AS n
        FROM (SELECT doc_id, unnest({_TERMS_SQL}) AS term FROM documents) GROUP BY doc_id, term
    ), totals AS (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf)::BIGINT AS n_terms FROM counts),
    weights AS (
        SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
        FROM counts, totals GROUP BY term, n_docs
    ), scores AS (
        SELECT item_id, doc_id,
               sum(weight * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_docs // n_terms))))::BIGINT AS score
        FROM (SELECT DISTINCT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark)
        JOIN weights USING (term) JOIN counts USING (term), totals GROUP BY ALL HAVING score > 0
    )
    SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
    FROM scores QUALIFY rank <= 10"""
