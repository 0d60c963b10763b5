-- uses: silver_collectors
WITH RECURSIVE contacts AS (
    SELECT collector_id, field, lower(trim(contact, ' ')) AS contact
    FROM silver_collectors UNPIVOT (contact FOR field IN (email, handle))
    WHERE collector_id IS NOT NULL AND trim(contact, ' ') <> ''
),
links AS (
    SELECT collector_id AS a, min(collector_id) OVER (PARTITION BY field, contact) AS b FROM contacts
),
reached(collector_id, other) AS (
    SELECT collector_id, collector_id FROM silver_collectors WHERE collector_id IS NOT NULL
    UNION
    SELECT b, other
    FROM reached JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = collector_id
    WHERE other < b
)
SELECT collector_id, min(other) AS cluster_id, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reached
GROUP BY collector_id
