WITH per AS (SELECT namespace, address, count(*) AS n, count(*) FILTER (WHERE dynamic) AS nd FROM contract_catalog GROUP BY 1, 2)
SELECT namespace, sum(n) AS rows, count(*) AS addresses, count(*) FILTER (WHERE n > 1) AS repeated, sum(nd) AS dynamic FROM per GROUP BY namespace
