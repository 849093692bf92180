"""Expected-result SQL (DuckDB dialect) for the metric jobs of the model family.

Both use ``fail_status_coefficient`` of every training user row as the score,
so they state exact results without a model. The AUC counts label pairs.
"""

_SCORES = """fail AS (
  SELECT id_user, avg(CASE WHEN status = 'fail' THEN 1 ELSE 0 END) AS f
  FROM train_transactions WHERE id_user IS NOT NULL GROUP BY id_user),
r AS (SELECT u.is_fraud AS y, coalesce(fail.f, 0) AS f FROM train_users u LEFT JOIN fail USING (id_user))"""

ROC_AUC = f"""WITH {_SCORES},
c AS (SELECT count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg FROM r),
w AS (SELECT sum(CASE WHEN a.f > b.f THEN 1.0 WHEN a.f = b.f THEN 0.5 ELSE 0.0 END) AS won
  FROM r a JOIN r b ON a.y = 1 AND b.y = 0)
SELECT n_pos, n_neg, CAST(won AS DOUBLE) / nullif(n_pos * n_neg, 0) AS auc FROM c, w"""

F1_SCORE = f"""WITH {_SCORES},
p AS (SELECT y, CASE WHEN f >= 0.5 THEN 1 ELSE 0 END AS pred FROM r),
c AS (SELECT count(*) FILTER (WHERE pred = 1 AND y = 1) AS tp, count(*) FILTER (WHERE pred = 1 AND y = 0) AS fp,
  count(*) FILTER (WHERE pred = 0 AND y = 1) AS fn, count(*) FILTER (WHERE pred = 0 AND y = 0) AS tn FROM p)
SELECT tp, fp, fn, tn, CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0) AS f1 FROM c"""
