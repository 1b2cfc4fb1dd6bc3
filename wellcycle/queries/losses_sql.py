"""DuckDB reference SQL for the loss history queries."""

EPOCHS_CTE = """
epochs AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY run_id, epoch) - 1 AS epoch_no,
           IF(isfinite(val_loss), val_loss, NULL) AS finite_loss
    FROM (SELECT DISTINCT * FROM loss_history)
)"""

TRAINING_PROGRESS_REPORT = f"""
WITH {EPOCHS_CTE}
SELECT model_name, epoch_no, run_id, loss, mcf_metric, plunger_speed_metric,
       val_loss, val_mcf_metric, val_plunger_speed_metric,
       date_diff('microsecond', max(logged_at) OVER model, TIMESTAMP '2024-03-01 06:00:00') / 6e7
           AS minutes_since_update
FROM epochs WINDOW model AS (PARTITION BY model_name) QUALIFY epoch_no > max(epoch_no) OVER model - 5
"""

LOSS_CURVES = f"""
WITH {EPOCHS_CTE}
SELECT model_name, epoch_no, unnest(repeat(['loss', 'mcf_metric', 'plunger_speed_metric'], 2)) AS metric,
       unnest(repeat(['train'], 3) || repeat(['validation'], 3)) AS split,
       unnest([loss, mcf_metric, plunger_speed_metric, val_loss, val_mcf_metric, val_plunger_speed_metric])
           AS metric_value
FROM epochs
"""

BEST_EPOCHS = f"""
WITH {EPOCHS_CTE}, compared AS (
    SELECT model_name, epoch_no, run_id, val_loss,
           min(finite_loss) OVER (PARTITION BY model_name ORDER BY epoch_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before,
           coalesce(finite_loss < coalesce(best_before, 'inf'::DOUBLE), false) AS is_best
    FROM epochs
)
SELECT *, coalesce(epoch_no = max(epoch_no) FILTER (is_best) OVER (PARTITION BY model_name), false) AS is_kept
FROM compared
"""
