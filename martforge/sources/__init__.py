"""Sources and sinks: input tables, typed CSV, JDBC and the catalog table store."""

from martforge.sources.tables import RawInputs, load_inputs, load_table
from martforge.sources.store import TableStore

__all__ = ["RawInputs", "load_inputs", "load_table", "TableStore"]
