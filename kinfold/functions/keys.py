"""Normalized match keys that ignore case, formatting, word order and legal suffixes.

Every key is null if its input is null or has no usable content after normalization.
"""

from kinfold.functions.cells import known
from kinfold.functions.sql import comma_join, literal

# Suffixes that identify the legal entity type rather than the company.
LEGAL_SUFFIXES = ("inc", "llc", "ltd", "corp")

WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{Nd}]"
PHONE_DIGITS = 10
PLACEHOLDER_PHONE_KEY = "0" * PHONE_DIGITS


def words(text: str) -> str:
    """Tokenize text into lowercase runs of letters, marks and digits, preserving order."""
    return f"regexp_extract_all(lower({text}), {literal(WORD_CHAR_PATTERN + '+')}, 0)"


def name_key(name: str) -> str:
    """Sort a name's words by code point, so that ``Family, Given`` matches ``Given Family``."""
    return f"nullif(array_join(sort_array({words(known(name))}), ' '), '')"


def email_key(email: str) -> str:
    """Trim and lowercase an email; null unless it is ``local@domain`` with one ``@``, no spaces."""
    return rf"IF(trim({email}) RLIKE r'\A[^@ ]+@[^@ ]+\z', lower(trim({email})), NULL)"


def phone_key(phone: str) -> str:
    """Extract the last ten digits before any extension."""
    digits = f"regexp_replace({phone}, '(?s)[xX].*|[^0-9]', '')"
    return rf"nullif(regexp_extract({digits}, r'[0-9]{{{PHONE_DIGITS}}}\z', 0), '')"


def company_key(company: str) -> str:
    """Normalize a company name, removing legal suffixes and preserving word order."""
    tokens = words(company)
    for suffix in LEGAL_SUFFIXES:
        tokens = f"array_remove({tokens}, {literal(suffix)})"
    return f"nullif(array_join({tokens}, ' '), '')"


def domain_key(domain: str) -> str:
    """Extract the host from a domain or URL, stripping any leading ``www.``."""
    host_pattern = r"r'\A(?:https?://)?(?:www\.)?([^/]*)'"
    return f"nullif(regexp_extract(lower(trim({domain})), {host_pattern}, 1), '')"


def trigrams(*texts: str) -> str:
    """Extract distinct character trigrams, ignoring nulls and texts under three characters."""
    trigram_arrays = (
        f"regexp_extract_all(coalesce({text}, ''), '(?s)(?=(...)).', 1)"
        for text in texts
    )
    return f"array_distinct(concat({comma_join(trigram_arrays)}))"


# Maps each match key to its staged source column and normalization function.
STANDARD_KEYS = {
    "name_key": ("name", name_key),
    "email_key": ("email_address", email_key),
    "phone_key": ("phone_number", phone_key),
    "company_key": ("company_name", company_key),
    "domain_key": ("company_domain", domain_key),
}
