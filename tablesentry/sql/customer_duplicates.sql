-- Accounts linked by equal emails, or by names of one country that differ in one character at most.
WITH RECURSIVE c AS (
    SELECT customer_id AS id, nullif(lower(trim(email, ' ')), '') AS email, nullif(lower(trim(full_name, ' ')), '') AS name, country
    FROM shop_customers
),
cut AS (
    SELECT id, country, name, unnest(list_distinct(list_transform(range(1, length(name) + 1), lambda i: name[:i - 1] || name[i + 1:]) || [name])) AS rest
    FROM c WHERE name IS NOT NULL AND country IS NOT NULL
),
near AS (
    SELECT a.id AS a, b.id AS b, a.name AS x, b.name AS y FROM cut a JOIN cut b USING (country, rest) WHERE a.id <> b.id
),
links AS (
    SELECT a.id AS a, b.id AS b FROM c a JOIN c b USING (email) WHERE a.id <> b.id
    UNION
    -- Names with a common rest match if they differ in length (by the character left out) or in one place.
    SELECT a, b FROM near
    WHERE x = y OR length(x) <> length(y)
       OR len(list_filter(range(1, length(x) + 1), lambda i: x[i] <> y[i])) = 1
),
reach AS (SELECT a AS id, a AS other FROM links UNION SELECT r.id, l.b FROM reach r JOIN links l ON l.a = r.other),
g AS (SELECT id, min(other) AS group_id FROM reach GROUP BY id)
SELECT id AS customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
