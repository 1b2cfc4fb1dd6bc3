"""Column names and table schemas."""

from collections.abc import Iterable

# The 77 features of a cycle, in CSV column order, which is also the model input order.
FEATURES = tuple("""
    gas_per_day plunger_speed flow_rate_end_flow afterflow_mins cl_end_flow
    tubing_pressure_avg_flow casing_pressure_avg_flow well_vent load_ratio_prior_open csg_over_line
    cycle_length shutin_length flow_length cas_tub_diff_max cas_tub_diff_avg
    cas_tub_diff_min cas_tub_diff_last tub_line_diff_max tub_line_diff_avg tub_line_diff_min
    avg_bhp avg_bhp_si avg_bhp_flow gas_per_cycle plunger_travel_time
    avg_slug_height well_vent_sec min_dp max_dp leaking_valve
    lift_mins plunger_fall_time avg_tub_min_line_flow_excess casing_flat_mins fall_est_diff_mins
    plunger_fall_excess csg_tub_diff_max_si avg_dp_flow slug_arrival slug_size_lt_max
    arrival_sensor_fail consec_non_arrivals cas_tub_diff_max_si max_slug_size tub_lt_line_si_mins
    dp_flow_gt_115_mins dp_flow_gt_mach_mins tub_line_diff_max_si plunger_fall_est_liquid plunger_fall_est_gas
    plunger_fall_est_total_csn csg_build_rate slug_change_at_open csg_rise_total_si line_pressure_avg_flow
    slug_rate_per_day off_time_long_pcent slug_size_at_open slug_pcent_max_open tub_cas_annulus_bridge
    percent_on_time_venting line_pressure_avg_si casing_diff line_pressure_jump_at_open arrival_fast_dry
    avg_csg_min_line avg_csg_min_line_shutin gas_in_tubing_before_open gas_produced_before_arrival
    gas_ratio_produced_over_stored fdt fspuddate casing_id tubing_id tubing_length_ft
    csg_line_diff_max_si percent_cl_end_flow
    """.split())

CLOSE_TRIGGER = "percent_cl_end_flow"
OPEN_TRIGGER = "csg_line_diff_max_si"
TIME_FEATURE = "fdt"
PIPE_SIZE_FEATURES = ("casing_id", "tubing_id", "tubing_length_ft")
MEASURED_FEATURES = tuple(
    name
    for name in FEATURES
    if name not in (TIME_FEATURE, "fspuddate", *PIPE_SIZE_FEATURES)
)

CONTROL_COLUMNS = ("ctl_close", "ctl_open")
INPUT_COLUMNS = FEATURES + CONTROL_COLUMNS
OUTCOMES = ("rate", "speed")
LABEL_COLUMNS = ("y_rate", "y_speed")

ID_COLUMNS = ("uwi", "well_name", "cycle_index", "start_time")
CYCLE_COLUMNS = ID_COLUMNS + FEATURES
CYCLE_KEY = ("uwi", "start_time", "cycle_index")
CYCLE_ORDER = ("start_time", "cycle_index", "row_id")

# The header of a per-well CSV file.
CSV_HEADER = (
    "UWI",
    "WELLNAME",
    "CYCLE_INDEX",
    "STARTTIME",
    *(name.upper() for name in FEATURES),
)

TRAIN_METRICS = ("loss", "mcf_metric", "plunger_speed_metric")
LOSS_METRICS = TRAIN_METRICS + tuple(f"val_{name}" for name in TRAIN_METRICS)

REPORT_VALUE_COLUMNS = tuple("""
    pred_rate rate_gain rate_gain_vs_recent pred_speed base_speed recent_speed
    suggested_close last_close diff_close suggested_open last_open diff_open
    avg_excess_off_time shutin_std avg_vent_seconds dloss_dtime last_cycle_time policy_loss
    """.split())


def double_fields_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema string that declares each of ``names`` as a double."""
    return ", ".join(f"{name} double" for name in names)


CYCLE_SCHEMA = f"uwi string, well_name string, cycle_index bigint, start_time timestamp_ntz, {double_fields_ddl(FEATURES)}"
CSV_SCHEMA = f"UWI string, WELLNAME string, CYCLE_INDEX bigint, STARTTIME timestamp_ntz, {double_fields_ddl(CSV_HEADER[4:])}"
EXAMPLE_SCHEMA = (
    "uwi string, step bigint, cycle_index bigint, start_time timestamp_ntz, features array<double>, "
    f"{double_fields_ddl(CONTROL_COLUMNS + LABEL_COLUMNS)}"
)
REPORT_SCHEMA = f"uwi string, {double_fields_ddl(REPORT_VALUE_COLUMNS)}"

TABLE_SCHEMAS = {
    "wells": "wellbore_id bigint, uwi string, well_name string, spud_date string",
    "downhole_sections": f"wellbore_id bigint, {double_fields_ddl(PIPE_SIZE_FEATURES)}",
    "cycle_facts": (
        "wellbore_id bigint, cycle_index bigint, start_time timestamp_ntz, date_calc timestamp_ntz, "
        f"is_partial_cycle int, plunger_arrival_flag string, {double_fields_ddl(MEASURED_FEATURES)}"
    ),
    "cycle_history": f"row_id bigint, {CYCLE_SCHEMA}",
    "cycle_deltas": f"row_id bigint, landed_at timestamp_ntz, {CYCLE_SCHEMA}",
    "landed_files": "file_id bigint, file_path string, landed_at timestamp_ntz, csv_text string",
    "stored_objects": "object_key string, modified_at timestamp_ntz, size_bytes bigint",
    "sequence_records": (
        "record_id bigint, snapshot_date date, uwi string, num_steps bigint, "
        "x array<array<float>>, y array<array<float>>"
    ),
    "loss_history": f"model_name string, run_id bigint, epoch int, logged_at timestamp_ntz, {double_fields_ddl(LOSS_METRICS)}",
    "network_weights": "tensor_name string, dims array<int>, weights array<float>",
    "response_terms": "term_id bigint, outcome string, input_a string, input_b string, coefficient double",
}
