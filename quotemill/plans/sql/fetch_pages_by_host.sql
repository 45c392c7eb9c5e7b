-- Without n_connections, which depends on how requests are dealt.
SELECT
    lower(regexp_extract(url, '^[A-Za-z]+://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1)) AS host,
    count(*) AS n_pages, CAST(sum(tries) AS BIGINT) AS n_tries,
    count(*) FILTER (outcome = 'ok') AS n_ok,
    count(*) FILTER (outcome = 'gave_up') AS n_gave_up,
    count(*) FILTER (outcome = 'failed') AS n_failed,
    CAST(coalesce(sum(strlen(html)), 0) AS BIGINT) AS n_bytes,
    sum(pow(2, tries - 1) - 1) AS backoff_seconds
FROM ${fetch_pages}
GROUP BY ALL
