WITH a AS (SELECT DISTINCT run_arg FROM merge_runs), p AS (
  SELECT run_arg, CASE WHEN regexp_full_match(run_arg, '[0-9]{8}')
                   AND strftime(try_strptime(run_arg, '%Y%m%d'), '%Y%m%d') = run_arg
                   AND CAST(try_strptime(run_arg, '%Y%m%d') AS DATE) < DATE '2099-12-31'
              THEN CAST(try_strptime(run_arg, '%Y%m%d') AS DATE) END AS run_date
  FROM a
)
SELECT run_arg, run_date IS NOT NULL AS valid, run_date, strftime(run_date, '%Y-%m-%d') AS run_text, run_date - 1 AS day_before FROM p
