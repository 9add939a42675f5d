"""Sources and sinks: input tables, stored feature tables, model bundles and exports."""

from transferwatch.sources.tables import (
    SourceError,
    bind_columns,
    load_p2p_batch,
    load_p2p_log,
    load_scored_transfers,
    load_trans_log,
    read_source,
    scan_p2p_batch,
    scan_p2p_log,
    scan_scored_transfers,
    scan_trans_log,
    table_path,
)
from transferwatch.sources.workspace import checkpoint_root, new_run_id, workspace_path

__all__ = [
    "SourceError",
    "bind_columns",
    "checkpoint_root",
    "load_p2p_batch",
    "load_p2p_log",
    "load_scored_transfers",
    "load_trans_log",
    "new_run_id",
    "read_source",
    "scan_p2p_batch",
    "scan_p2p_log",
    "scan_scored_transfers",
    "scan_trans_log",
    "table_path",
    "workspace_path",
]
