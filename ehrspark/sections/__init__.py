"""Section builders: every clinical domain rendered to the uniform section row."""

from ehrspark.sections.builders import BUILDERS, SectionContext, build_sections
from ehrspark.sections.profiles import EXTRACT, PROFILES, V1, V2, Profile, get_profile

__all__ = ["BUILDERS", "SectionContext", "build_sections", "EXTRACT", "PROFILES", "V1",
           "V2", "Profile", "get_profile"]
