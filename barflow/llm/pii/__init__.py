"""Detect and redact personal data (PII) using bootstrapped contextual extraction.

Entities whose format can be validated serve as seeds (``formats``). Their surrounding words become patterns, which are
scored against the identifiers they extract. Trusted patterns then find identifiers that match no known format, and
these in turn provide evidence for new patterns (``bootstrap``). ``spans`` applies the result to documents.
"""

from barflow.llm.pii.bootstrap import Bootstrap, Extraction, extract_identifiers
from barflow.llm.pii.formats import VALIDATED_KINDS
from barflow.llm.pii.spans import find_personal_data, redact

__all__ = [
    "VALIDATED_KINDS",
    "Bootstrap",
    "Extraction",
    "extract_identifiers",
    "find_personal_data",
    "redact",
]
