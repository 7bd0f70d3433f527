"""Profiles: which section builders run and how their rows are formatted.

* ``v2`` -- the revision history profile (the default);
* ``v1`` -- the first history profile: complaint fallback, no allergies, record times kept as text, the final diagnosis appended;
* ``extract`` -- compact export documents: short laboratory and medication
  texts and a second, condition-only discharge section;
* ``complete`` -- export documents with procedures as well.

Procedures and follow-up appointments have builders of their own and are in no
document unless ``Profile.plus`` adds them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Profile:
    name: str
    builders: tuple[str, ...]
    # SectionTime as the stored text (True) or a time of day on 1900-01-01.
    time_as_text: bool = False
    # IsAbnormal outside Laboratory: False, or None for NULL.
    abnormal_outside_lab: bool | None = False
    # Laboratory text without reference ranges, never abnormal.
    lab_short: bool = False
    # Non-compound medication text ends after the dosing frequency.
    medication_short: bool = False
    # First-profile diagnosis: early-diagnosis author hidden, final diagnosis appended.
    diagnosis_v1: bool = False
    # Procedure times repaired (dot separators, invalid times NULL).
    repair_procedure_time: bool = True
    # Section types that a document orders by date and text, not by time and record.
    by_text: tuple[str, ...] = ()

    def without(self, *names: str) -> "Profile":
        """The profile minus some builders.  Removing ``review_of_system`` or
        ``vital_sign`` splits the combined ``observations`` builder and keeps
        the other half."""
        out = []
        for b in self.builders:
            if b == "observations" and set(names) & set(OBSERVATION_PARTS):
                out += [p for p in OBSERVATION_PARTS if p not in names]
            elif b not in names:
                out.append(b)
        return replace(self, builders=tuple(out))

    def plus(self, *names: str) -> "Profile":
        return replace(self, builders=self.builders + tuple(n for n in names
                                                            if n not in self.builders))


# Review-of-system and vital-sign sections come from one builder ("observations")
# that scans the observation table once.
OBSERVATION_PARTS = ("review_of_system", "vital_sign")
V2_BUILDERS = (
    "chief_complaint", "observations", "diagnosis", "laboratory",
    "imaging", "medication", "notes", "discharge", "allergy", "surgery",
    "radiotherapy", "hemodialysis", "nutrition",
)

V2 = Profile("v2", V2_BUILDERS)

V1 = Profile(
    "v1",
    ("chief_complaint", "complaint_fallback", "observations", "diagnosis",
     "laboratory", "imaging", "medication", "notes", "discharge"),
    time_as_text=True, abnormal_outside_lab=None, diagnosis_v1=True,
    repair_procedure_time=False)

EXTRACT = Profile("extract", V2_BUILDERS + ("discharge_short",), lab_short=True,
                  medication_short=True)

COMPLETE = replace(EXTRACT.plus("procedure"), name="complete",
                   by_text=("Surgery", "Radiotherapy", "Hemodialysis", "Nutrition", "Procedure"))

PROFILES = {"v1": V1, "v2": V2, "extract": EXTRACT, "complete": COMPLETE}


def get_profile(profile) -> Profile:
    if isinstance(profile, Profile):
        return profile
    try:
        return PROFILES[profile]
    except KeyError:
        raise ValueError(f"unknown profile {profile!r}") from None
