"""Service log search and error reports."""

from ehrspark.logs.errors import read_service_logs, service_errors
from ehrspark.logs.search import read_log_folder, read_log_lines, search_logs

__all__ = ["read_log_folder", "read_log_lines", "read_service_logs", "search_logs", "service_errors"]
