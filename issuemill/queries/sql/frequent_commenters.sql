SELECT author, count(*) AS n_comments, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM embedded
WHERE author IS NOT NULL
GROUP BY author
QUALIFY n_comments >= 0.005 * n_total
