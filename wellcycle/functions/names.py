"""SQL expressions that parse metadata from file names and paths."""

WELL_ID_LENGTH = 10


def base_name(path: str) -> str:
    """Return the part of ``path`` after the last slash."""
    return f"substring_index({path}, '/', -1)"


def parse_well_id_from_path(path: str) -> str:
    """Extract the well ID from ``.../<uwi>.csv``, or return null for any other extension."""
    file_name = base_name(path)
    return f"IF(endswith({path}, '.csv'), left({file_name}, length({file_name}) - 4), NULL)"


def parse_well_id_from_folder(path: str) -> str:
    """Extract the well ID from this library's output layout, ``.../well=<uwi>/<part>.csv``. Other paths return null."""
    return f"nullif(regexp_extract({path}, '(?:^|/)well=([^/~]+)/[^/]+[.]csv$', 1), '')"


def is_valid_well_id(well_id: str) -> str:
    """Check whether a well ID has the expected length."""
    return f"(length({well_id}) = {WELL_ID_LENGTH})"


def parse_record_count(file_name: str) -> str:
    """Extract the record count from a snapshot file name like ``...-120-Records.bin``."""
    return f"try_cast(regexp_extract({file_name}, '-([0-9]+)-Records[.]', 1) AS bigint)"


def parse_parameter_count(model_name: str) -> str:
    """Extract the trainable parameter count from a model name like ``..._9000-TrainableVars_...``."""
    return f"try_cast(regexp_extract({model_name}, '_([0-9]+)-TrainableVars_', 1) AS bigint)"
