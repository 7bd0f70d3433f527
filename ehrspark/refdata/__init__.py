"""Reference data: the item master and keyed setting parameters."""

from ehrspark.refdata.items import list_items
from ehrspark.refdata.requests import RequestResult, apply_requests
from ehrspark.refdata.settings import (SETTING_KEY, WriteResult, delete_settings, get_setting,
                                       insert_settings, list_settings, update_settings)

__all__ = ["list_items", "RequestResult", "SETTING_KEY", "WriteResult", "apply_requests",
           "delete_settings", "get_setting", "insert_settings", "list_settings", "update_settings"]
