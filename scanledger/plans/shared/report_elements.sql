-- One row per element of each study's well-formed report. DuckDB has no XML functions, so this works on tags and
-- text. It covers what reports contain, which is short of all XML: no DTD, no single-quoted attributes.
WITH tokens AS (
    SELECT study_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT study_id,
            regexp_extract_all(report_xml, '(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<[^<>]*>|&#?\w+;|[^<&]+|.') AS parts
        FROM (SELECT DISTINCT study_id, report_xml FROM imaging_studies)
    )
), classified AS (
    SELECT *,
        regexp_extract(token, '^</?([\w:.-]+)', 1) AS name,
        name <> '' AND token NOT LIKE '</%' AS opens,
        name <> '' AND (token LIKE '</%' OR token LIKE '%/>') AS closes,
        CASE
            WHEN token LIKE '<![CDATA[%]]>' THEN token[10:-4]
            WHEN token LIKE '&#x%' THEN chr(('0' || token[3:-2])::INT)
            WHEN token LIKE '&#%' THEN chr(token[3:-2]::INT)
            WHEN token LIKE '&%'
                THEN (MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': ''''})[token]
            WHEN token NOT LIKE '<%' THEN token
        END AS text
    FROM tokens
    WHERE token NOT LIKE '<!--%-->' AND token NOT LIKE '<?%?>'
), nested AS (
    SELECT *,
        (sum(opens::INT - closes::INT) OVER so_far + closes::INT)::INT AS depth,
        max(place) FILTER (name <> '') OVER so_far AS last_tag
    FROM classified
    WINDOW so_far AS (PARTITION BY study_id ORDER BY place)
), checked AS (
    SELECT *,
        coalesce(string_agg(text, '' ORDER BY place) OVER (PARTITION BY study_id, last_tag), '') AS leading_text,
        CASE
            WHEN name = '' THEN text IS NOT NULL AND (depth > 0 OR regexp_full_match(token, '\s+'))
            WHEN opens THEN true
            ELSE name IS NOT DISTINCT FROM lag(name) OVER (PARTITION BY study_id, depth, name = '' ORDER BY place)
        END AS is_valid
    FROM nested
), elements AS (
    SELECT * FROM checked
    WINDOW document AS (PARTITION BY study_id)
    QUALIFY opens
        AND bool_and(is_valid) OVER document
        AND sum(opens::INT - closes::INT) OVER document = 0
        AND count(*) FILTER (opens AND depth <= 1) OVER document = 1
), ancestors AS (
    SELECT e.study_id, e.place, a.depth, arg_max(a.name, a.place) AS name, arg_max(a.token, a.place) AS tag
    FROM elements e
    JOIN elements a ON a.study_id = e.study_id AND a.place <= e.place AND a.depth <= e.depth
    GROUP BY ALL
)
SELECT study_id, place, depth, name, token AS tag, leading_text AS text, path, in_namespace
FROM elements
JOIN (
    SELECT study_id, place,
        string_agg('/' || name, '' ORDER BY depth) AS path,
        bool_or(regexp_matches(tag, '\sxmlns="[^"]')) AS in_namespace
    FROM ancestors
    GROUP BY ALL
) USING (study_id, place)
