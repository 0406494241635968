"""DuckDB SQL for the queries on training samples, stored networks and training logs."""


def _is_finite_vector(vector: str, width: int) -> str:
    return f"(len({vector}) = {width} AND len([v FOR v IN {vector} IF isfinite(v)]) = {width})"


_SPLIT = """CASE WHEN row_number() OVER (ORDER BY row_id) <= 4 * count(*) OVER () // 5
                 THEN 'train' ELSE 'validation' END"""
_HAS_VALID_TARGETS = _is_finite_vector("targets", 4)

_OUTPUTS_CTE = f"""
WITH RECURSIVE units AS MATERIALIZED (
    SELECT *, layer_no = max(layer_no) OVER (PARTITION BY model_name) AS is_last FROM saved_models
), signals(model_name, row_id, layer_no, is_last, outputs) AS (
    SELECT unnest(['deep', 'medium', 'small']), row_id, 0, false, features
    FROM training_samples WHERE {_is_finite_vector("features", 3)}
    UNION ALL
    SELECT model_name, row_id, layer_no, is_last,
           list(CASE WHEN is_last THEN total ELSE greatest(total, 0) END ORDER BY unit_no)
    FROM (
        SELECT u.*, row_id, bias + list_dot_product(weights, outputs) AS total
        FROM signals s JOIN units u ON u.model_name = s.model_name AND u.layer_no = s.layer_no + 1
    )
    GROUP BY ALL
), scored AS (
    SELECT model_name, row_id, outputs, features[1] AS elapsed,
           CASE WHEN {_HAS_VALID_TARGETS}
                THEN list_avg([abs(outputs[n] - targets[n]) FOR n IN [1, 2, 3, 4]]) END AS error
    FROM signals JOIN training_samples USING (row_id)
    WHERE is_last
)"""

HOLDOUT_SPLIT = f"""
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS seq_no, {_SPLIT} AS split
FROM training_samples
"""

DEEP_PREDICTIONS = f"""{_OUTPUTS_CTE}
SELECT row_id, outputs[1] AS p1, outputs[2] AS p2, outputs[3] AS p3, outputs[4] AS p4
FROM training_samples LEFT JOIN (SELECT * FROM scored WHERE model_name = 'deep') USING (row_id)
"""

NETWORK_ERRORS = f"""{_OUTPUTS_CTE}, splits AS (
    SELECT row_id, unnest([{_SPLIT}, 'all']) AS split
    FROM training_samples WHERE {_is_finite_vector("features", 3)} AND {_HAS_VALID_TARGETS}
)
SELECT model_name, split, count(error) AS n_samples, avg(error) AS mae
FROM (VALUES ('deep'), ('medium'), ('small')) m(model_name)
CROSS JOIN (VALUES ('train'), ('validation'), ('all')) s(split)
LEFT JOIN (SELECT * FROM scored JOIN splits USING (row_id)) USING (model_name, split)
GROUP BY ALL
"""

ERRORS_BY_ELAPSED_TIME = f"""{_OUTPUTS_CTE}
SELECT floor(elapsed * 4) / 4 + 0e0 AS bin_start, count(*) AS n_scored, count(error) AS n_labelled,
       avg(error) AS mae
FROM scored
WHERE model_name = 'deep'
GROUP BY ALL
"""

# Discrete orthogonal polynomials of degree 0 to 3 over the 51-point window x = -25 to 25. The
# least-squares cubic fit is the sum of the projections onto this basis.
_POLYNOMIALS = ("1", "{x}", "(3 * pow({x}, 2) - 650)", "(5 * pow({x}, 3) - 1949 * {x})")


def _projection(polynomial: str) -> str:
    epoch_basis, window_basis = (
        polynomial.format(x=f"({alias}.place - e.middle)") for alias in "ew"
    )
    return f"{epoch_basis} * sum(w.raw_value * {window_basis}) / sum(pow({window_basis}, 2))"


SMOOTHED_CURVES = f"""
WITH epochs AS (
    SELECT run_id, metric, epoch_no, avg(metric_value) AS raw_value
    FROM learning_curves WHERE isfinite(metric_value) GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, metric ORDER BY epoch_no) AS place,
           count(*) OVER (PARTITION BY run_id, metric) AS n,
           least(greatest(place, 26), n - 25) AS middle
    FROM epochs
)
SELECT e.run_id, e.metric, e.epoch_no, e.raw_value,
       CASE WHEN e.n >= 51 THEN {" + ".join(map(_projection, _POLYNOMIALS))} END AS smooth_value
FROM placed e JOIN placed w
  ON w.run_id = e.run_id AND w.metric = e.metric AND abs(w.place - e.middle) <= 25
GROUP BY e.run_id, e.metric, e.epoch_no, e.raw_value, e.n, e.place, e.middle
"""

RUN_SUMMARIES = f"""
WITH curves AS (
    SELECT *, metric = 'val_mae' AND smooth_value <= 0.1 AS good,
           max(epoch_no) FILTER (metric = 'val_mae' AND smooth_value > 0.1)
               OVER (PARTITION BY run_id) AS last_bad
    FROM ({SMOOTHED_CURVES})
    WHERE metric IN ('mae', 'val_mae')
)
SELECT run_id, count(DISTINCT epoch_no) AS n_epochs,
       max_by(smooth_value, epoch_no) FILTER (metric = 'mae') AS final_train_mae,
       max_by(smooth_value, epoch_no) FILTER (metric = 'val_mae') AS final_val_mae,
       min(epoch_no) FILTER (good) AS first_good_epoch,
       min(epoch_no) FILTER (good AND (last_bad IS NULL OR epoch_no > last_bad)) AS stable_epoch
FROM curves
GROUP BY run_id
"""

RUN_PROGRESS = """
WITH logs AS (
    SELECT *, max(epoch_no) OVER series AS last_epoch,
           min(metric_value) FILTER (isfinite(metric_value)) OVER series AS best_value
    FROM learning_curves
    WINDOW series AS (PARTITION BY run_id, metric)
)
SELECT run_id, metric, last_epoch, best_value,
       min(epoch_no) FILTER (metric_value = best_value) AS best_epoch,
       min(epoch_no) FILTER (isfinite(metric_value) AND metric_value <= 0.1) AS first_good_epoch,
       count(*) FILTER (epoch_no = last_epoch AND NOT isfinite(metric_value)) > 0 AS diverged
FROM logs
GROUP BY run_id, metric, last_epoch, best_value
"""
