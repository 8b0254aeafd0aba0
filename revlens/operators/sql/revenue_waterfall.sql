-- Monthly revenue change by kind of customer, over the full grid of users and months.
WITH a AS (SELECT dataset_id, user_id, strftime(date, '%Y-%m') AS month,
                  coalesce(sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END), 0.0) AS amount
           FROM activity WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
g AS (SELECT u.dataset_id, u.user_id, m.month, CASE WHEN a.amount >= 0.005 THEN a.amount ELSE 0.0 END AS amount
      FROM (SELECT DISTINCT dataset_id, user_id FROM a) u JOIN (SELECT DISTINCT dataset_id, month FROM a) m USING (dataset_id)
      LEFT JOIN a USING (dataset_id, user_id, month)),
c AS (SELECT *, coalesce(lag(amount) OVER w, 0.0) AS was,
             coalesce(max(amount) OVER (PARTITION BY dataset_id, user_id ORDER BY month
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS best
      FROM g WINDOW w AS (PARTITION BY dataset_id, user_id ORDER BY month))
SELECT dataset_id, month, sum(was) AS opening,
       coalesce(sum(amount) FILTER (was = 0 AND best = 0), 0.0) AS new,
       coalesce(sum(amount) FILTER (was = 0 AND best > 0), 0.0) AS reactivated,
       coalesce(sum(amount - was) FILTER (was > 0 AND amount > was), 0.0) AS expansion,
       coalesce(sum(was - amount) FILTER (amount > 0 AND amount < was), 0.0) AS contraction,
       coalesce(sum(was) FILTER (amount = 0), 0.0) AS churned,
       sum(amount) AS closing,
       count(*) FILTER (was = 0 AND best = 0 AND amount > 0) AS new_users,
       count(*) FILTER (was > 0 AND amount = 0) AS churned_users
FROM c GROUP BY ALL
