"""Code values of the hospital information system.

Codes can differ between installations, so they live in one overridable
object.  Pass a modified :class:`Codes` to any operator that takes ``codes``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Codes:
    # GCVisitStatus values whose visits never appear in documents (cancelled).
    excluded_visit_status: tuple[str, ...] = ("X020^006",)
    # GCPatientNoteType of a subjective note (first-profile complaint fallback).
    subjective_note_type: str = "X011^007"
    # GCParamedicMasterType of a physician author.
    physician_author_type: str = "X019^001"
    # GCDiagnoseType of an early diagnosis (first profile hides its author).
    early_diagnosis_type: str = "X029^000"
    # GCValueType of a vital sign printed together with its unit.
    vital_value_with_unit: str = "X103^001"
    # GCAppointmentStatus values of deleted and cancelled appointments.
    excluded_appointment_status: tuple[str, ...] = ("0278^004", "0278^001")
    # ResultFlag of a normal laboratory result.
    normal_result_flag: str = "N"
    # GCLabTestResultType of a numeric laboratory test.
    numeric_lab_test: str = "NUMERIC"
    # Payer columns of the national health insurer.
    insurer_customer_type: str = "BPJS"
    insurer_partner_name: str = "BPJS KESEHATAN"
    # GCItemType code of each item-type name.
    item_types: Mapping[str, str] = field(default_factory=lambda: {
        "pelayanan": "X001^001",
        "obat": "X001^002",
        "alkes": "X001^003",
        "lab": "X001^004",
        "radiologi": "X001^005",
        "penunjang_medis": "X001^006",
        "mcu": "X001^007",
        "non_medis": "X001^008",
        "gizi": "X001^009",
    }, hash=False)

    def item_type_code(self, alias: str) -> str:
        """Map a trimmed, lower-cased alias to its GCItemType code."""
        key = (alias or "").strip().lower()
        if key not in self.item_types:
            raise ValueError(f"unknown item type alias: {alias!r}")
        return self.item_types[key]


DEFAULT_CODES = Codes()
