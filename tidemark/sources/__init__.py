"""Where data is read from and written to: the raw zone, cleaned tables and the audit log."""

from tidemark.sources.audit_log import AUDIT_COLUMNS, AUDIT_SCHEMA, AUDIT_TABLE, AuditLog, LoadRecord
from tidemark.sources.raw import RawZone
from tidemark.sources.tables import SchemaMismatch, TableStore

__all__ = ["AUDIT_COLUMNS", "AUDIT_SCHEMA", "AUDIT_TABLE", "AuditLog", "LoadRecord", "RawZone",
           "SchemaMismatch", "TableStore"]
