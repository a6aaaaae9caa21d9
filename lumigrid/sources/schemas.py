"""Explicit schemas. Nothing is inferred, so type mismatches fail instead of being misread."""

from lumigrid.settings import LARGE, LARGE_PSF

# The five tables that the simulator writes for each run.
RUN_TABLES = ("run_config", "particles", "sns_response", "sns_positions", "hits")

# Event ids restart in every production and can repeat, so events need a composite key.
EVENT_KEY = ["file_id", "event_id"]
POINT_COLUMNS = ["initial_x", "initial_y", "initial_z"]


def _double_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} double" for name in names)


SCHEMAS = {
    "run_files": (
        "file_id bigint, file_path string, detector string, production string, "
        "finished_at timestamp, arrived_at timestamp"
    ),
    "run_config": "file_id bigint, param_key string, param_value string",
    "particles": (
        "file_id bigint, event_id bigint, particle_no int, particle_name string, "
        "initial_x double, initial_y double, initial_z double"
    ),
    "sns_response": (
        "file_id bigint, event_id bigint, sensor_id bigint, time_bin bigint, charge bigint"
    ),
    "sns_positions": (
        "file_id bigint, sensor_id bigint, sensor_name string, x double, y double, z double"
    ),
    "hits": (
        "file_id bigint, event_id bigint, hit_no int, x float, y float, z float, "
        "hit_time float, energy float, volume_name string"
    ),
    "moment_batches": (
        "batch_id bigint, signal_type string, task_id bigint, sim_version string, "
        "written_at timestamp"
    ),
    "moment_rows": (
        "batch_id bigint, sensor_id bigint, x double, y double, z double, "
        "n bigint, sum_q double, sum_q2 double"
    ),
    "sensors": (
        "sensor_id bigint, detector string, kind string, sensor_x double, sensor_y double, "
        "channel_no int, adc_to_pes double, sigma double"
    ),
    "old_light_table": _double_columns_ddl(
        "x", "y", *(f"pmt_{i}" for i in LARGE.pmt_ids), "pmt_total"
    ),
    "old_psf": _double_columns_ddl(
        "dist_xy", *(f"z_m{k + 1}" for k in range(LARGE_PSF.depth.bins))
    ),
}
