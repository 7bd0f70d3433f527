"""End-to-end plans: patient histories and visit-document exports."""

from ehrspark.plans.extract import (ExtractPage, extract_all_visits, extract_documents,
                                    extract_page, extract_paged_loop, extract_visits)

__all__ = [
    "ExtractPage", "extract_all_visits", "extract_documents", "extract_page",
    "extract_paged_loop", "extract_visits",
    
]
