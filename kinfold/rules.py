"""Run configuration: match rules, source priority and cleaning presets."""

from dataclasses import dataclass, replace

# Strings that spreadsheets and DataFrame libraries use to represent missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Feeds ordered from most to least trusted.
SOURCE_PRIORITY = ("acme", "rapid", "crm")


@dataclass(frozen=True)
class MatchRule:
    """Conditions for matching two contact records. All clauses must hold; nulls never match.

    Attributes:
        equal: Blocking key columns, which must all be equal. Records sharing them form a *block*.
        equal_or_unknown: Columns that must be equal unless either side is ``N/A``.
        any_equal: Columns of which at least one must be equal.
        ignore_case: Ignore case and trailing spaces when comparing strings.
        unknown_is_null: Treat ``N/A`` as null in ``equal`` and ``any_equal`` columns.
    """

    equal: tuple[str, ...]
    equal_or_unknown: tuple[str, ...] = ()
    any_equal: tuple[str, ...] = ()
    ignore_case: bool = False
    unknown_is_null: bool = False

    def __post_init__(self) -> None:
        if not self.equal:
            raise ValueError(
                "a match rule needs at least one `equal` column to join on"
            )
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(
                f"a match rule may use each column once, got {self.columns}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns referenced by the rule."""
        return (*self.equal, *self.equal_or_unknown, *self.any_equal)


EMAIL_RULE = MatchRule(
    equal=("email_address",),
    equal_or_unknown=("name",),
    any_equal=("company_name", "company_domain"),
)

NAME_RULE = MatchRule(
    equal=("name",),
    any_equal=("email_address", "phone_number"),
    unknown_is_null=True,
)


@dataclass(frozen=True)
class Preset:
    """Options for handling missing, unknown and conflicting values throughout the pipeline.

    Attributes:
        missing_tokens: Strings to replace with null.
        lenient_flags: Parse case-insensitive ``true`` and ``1`` as an opt-out, not only ``TRUE``.
        unknown_is_value: Treat ``N/A`` as a regular value: it is a valid grouping key and takes
            precedence over a known value from a lower-priority feed.
        keep_tied_sightings: Keep all of a visitor's events tied on the latest date, and drop
            events without an IP address or a date. Otherwise keep exactly one per visitor.
        overwrite_facts: Overwrite known as well as unknown company attributes from the donor row.
        month_first_recency: Pick the latest row by comparing ``MM/DD/YY`` date strings.
        inherit_created: Give the surviving record the earliest creation date in its group.
        empty_signals: The string written for a contact without intent signals.
    """

    missing_tokens: tuple[str, ...]
    lenient_flags: bool
    unknown_is_value: bool
    keep_tied_sightings: bool
    overwrite_facts: bool
    month_first_recency: bool
    inherit_created: bool
    empty_signals: str


# Interprets values literally. Consumers of an existing contact table rely on these rules.
LITERAL = Preset(
    missing_tokens=MISSING_TOKENS,
    lenient_flags=False,
    unknown_is_value=True,
    keep_tied_sightings=True,
    overwrite_facts=True,
    month_first_recency=True,
    inherit_created=False,
    empty_signals='"[]"',
)

# Avoids silent data loss. `NA` is kept because it is also a country code.
CORRECTED = Preset(
    missing_tokens=tuple(token for token in MISSING_TOKENS if token != "NA"),
    lenient_flags=True,
    unknown_is_value=False,
    keep_tied_sightings=False,
    overwrite_facts=False,
    month_first_recency=False,
    inherit_created=True,
    empty_signals="[]",
)

# Staging preset for compliance jobs: LITERAL, but accepts alternative opt-out spellings.
LITERAL_WITH_LENIENT_FLAGS = replace(LITERAL, lenient_flags=True)

PRESETS = {"literal": LITERAL, "corrected": CORRECTED}
