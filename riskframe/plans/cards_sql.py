"""Expected-result SQL (DuckDB dialect) of the jobs on cards."""

from riskframe.plans.features_sql import TRAIN_TX, parsed_attempts
from riskframe.plans.quality_sql import DEDUP_TRANSACTIONS

_PAIRS = """p AS (
  SELECT DISTINCT id_user, card_mask_hash AS card FROM (
    SELECT id_user, card_mask_hash FROM train_transactions
    UNION ALL SELECT id_user, card_mask_hash FROM followup_transactions)
  WHERE id_user IS NOT NULL)"""

CARD_SHARING = f"""WITH {_PAIRS},
c AS (SELECT card, count(*) AS n FROM p WHERE card IS NOT NULL GROUP BY card)
SELECT id_user, count(c.card) AS unique_cards, count(*) FILTER (WHERE n > 1) AS shared_cards,
  coalesce(max(n), 0) AS max_users_per_card
FROM p LEFT JOIN c USING (card) GROUP BY id_user"""

FRAUD_RINGS = f"""WITH RECURSIVE {_PAIRS},
links AS (SELECT DISTINCT a.id_user AS a, b.first AS b
  FROM p a JOIN (SELECT card, min(id_user) AS first FROM p WHERE card IS NOT NULL GROUP BY card) b USING (card)),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (SELECT a, b FROM edges UNION SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a),
ring AS (SELECT a AS id_user, min(b) AS ring_id FROM reach GROUP BY a),
n AS (SELECT ring_id, count(*) AS ring_users,
    count(*) FILTER (WHERE id_user IN (SELECT id_user FROM train_users WHERE is_fraud = 1)) AS ring_fraud_users
  FROM ring GROUP BY ring_id)
SELECT id_user, ring_id, ring_users, ring_fraud_users FROM ring JOIN n USING (ring_id) WHERE ring_users > 1"""

CARD_TESTING_RUNS = f"""WITH {TRAIN_TX},
marked AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM tx WHERE id_user IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY id_user ORDER BY ts, tx_seq)),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY id_user ORDER BY ts, tx_seq ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT id_user, min(ts) AS run_start, max(ts) AS run_end, count(*) AS attempts,
  count(DISTINCT card_mask_hash) AS cards, count(*) FILTER (WHERE status = 'fail') AS failed
FROM runs GROUP BY id_user, run HAVING count(DISTINCT card_mask_hash) > 1"""

_BOTH = "(SELECT * FROM train_transactions UNION ALL SELECT * FROM followup_transactions)"

ATTEMPT_SEQUENCES = f"""WITH {parsed_attempts(f"({DEDUP_TRANSACTIONS})")},
o AS (SELECT *, row_number() OVER (PARTITION BY id_user ORDER BY ts, tx_seq) AS n
  FROM tx WHERE id_user IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, coalesce(max(CASE WHEN status IS DISTINCT FROM 'fail' THEN n END)
    OVER (PARTITION BY id_user ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM o)
SELECT s.tx_seq, s.id_user, s.ts AS success_time, min(f.ts) AS first_fail_time, count(*) AS fails,
  count(DISTINCT f.card_mask_hash) AS failed_cards
FROM s JOIN o f ON f.id_user = s.id_user AND f.n > s.before AND f.n < s.n AND f.ts >= s.ts - INTERVAL 1 HOUR
WHERE s.status = 'success' AND s.card_mask_hash IS NOT NULL
GROUP BY s.tx_seq, s.id_user, s.ts
HAVING count(*) >= 3 AND count(*) FILTER (WHERE f.card_mask_hash = s.card_mask_hash) = 0"""

CONCURRENT_CARD_USE = f"""WITH {parsed_attempts(_BOTH)},
span AS (SELECT card_mask_hash AS card, id_user, min(ts) AS a, max(ts) AS b FROM tx
  WHERE card_mask_hash IS NOT NULL AND id_user IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
pairs AS (SELECT x.card, count(*) AS overlapping_pairs, min(greatest(x.a, y.a)) AS first_overlap
  FROM span x JOIN span y ON x.card = y.card AND x.id_user < y.id_user AND x.a <= y.b AND y.a <= x.b GROUP BY x.card),
depth AS (SELECT x.card, x.a, count(DISTINCT y.id_user) AS n
  FROM span x JOIN span y ON x.card = y.card AND x.a BETWEEN y.a AND y.b GROUP BY x.card, x.a)
SELECT card AS card_mask_hash, (SELECT count(*) FROM span s WHERE s.card = p.card) AS users, overlapping_pairs,
  (SELECT max(n) FROM depth d WHERE d.card = p.card) AS max_concurrent, first_overlap
FROM pairs p"""

FOLLOWUP_STATE = f"""WITH {TRAIN_TX},
{parsed_attempts("followup_transactions").replace("tx AS", "later AS", 1)},
h AS (SELECT *, 0 AS late FROM tx UNION ALL SELECT *, 1 FROM later),
mine AS (SELECT q.tx_seq, count(*) AS n, count(*) FILTER (WHERE h.status = 'fail') AS fails,
    count(DISTINCT h.card_mask_hash) AS cards,
    arg_max(struct_pack(t := h.ts, card := h.card_mask_hash, country := h.payment_country), row(h.ts, h.late, h.tx_seq))
      FILTER (WHERE h.status = 'success') AS last
  FROM later q JOIN h ON h.id_user = q.id_user AND h.ts < q.ts GROUP BY q.tx_seq),
others AS (SELECT q.tx_seq, count(DISTINCT h.id_user) AS n
  FROM later q JOIN h ON h.card_mask_hash = q.card_mask_hash AND h.ts < q.ts AND h.id_user <> q.id_user GROUP BY q.tx_seq)
SELECT q.tx_seq, q.id_user,
  CASE WHEN known THEN coalesce(m.n, 0) END AS prior_attempts,
  CASE WHEN known THEN coalesce(m.fails, 0) END AS prior_fails,
  CASE WHEN known THEN coalesce(m.cards, 0) END AS prior_cards,
  CASE WHEN known THEN coalesce(o.n, 0) END AS card_other_users,
  epoch_us(q.ts) / 1e6 - epoch_us(last.t) / 1e6 AS seconds_since_success,
  q.card_mask_hash = last.card AS same_card, q.payment_country = last.country AS same_country
FROM (SELECT *, id_user IS NOT NULL AND ts IS NOT NULL AS known FROM later) q
LEFT JOIN mine m USING (tx_seq) LEFT JOIN others o USING (tx_seq)"""


def _risk_rounds(rounds: int) -> str:
    """CTEs ``r0`` to ``r<rounds>``: the risk of every user after each round."""
    steps = (
        f"""r{i} AS (SELECT id_user, CASE WHEN id_user IN (FROM bad) THEN 1 ELSE 0.5 * avg(c.risk) END AS risk
  FROM q JOIN (SELECT card, avg(risk) AS risk FROM q JOIN r{i - 1} USING (id_user) GROUP BY card) c USING (card) GROUP BY id_user)"""
        for i in range(1, rounds + 1)
    )
    return ",\n".join(steps)


CARD_RISK_SPREAD = f"""WITH {_PAIRS},
q AS (SELECT id_user, card FROM p WHERE card IS NOT NULL),
bad AS (SELECT id_user FROM train_users WHERE is_fraud = 1),
r0 AS (SELECT DISTINCT id_user, CASE WHEN id_user IN (FROM bad) THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS risk FROM q),
{_risk_rounds(10)}
SELECT id_user, risk::DOUBLE AS risk FROM r10"""
