"""Test helpers for building small corpora. All text is synthetic."""

import random

from kinfold.operators.frames import create_local_df

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "anchor bits bucket checksum component copies fingerprint found host kept key label lane marks "
    "origin part position quality rank row score segment shard size spans start target weight"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "a\u00a0b İ ΑΣ 😀 e\u0301",
    "\x00\x01 \x1c\x85",
)


def make_df(spark, rows, schema, partitions=3):
    """Create a repartitioned DataFrame with extra columns that test for name collisions."""
    df = create_local_df(spark, rows, schema).repartition(partitions)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "a.b"))
    )


def documents(spark, rows, partitions=3):
    """Create a corpus DataFrame from ``(doc_id, text)`` rows."""
    return make_df(spark, rows, "doc_id BIGINT, text STRING", partitions)


def random_prose(seed, num_words):
    """Generate text from random pseudo-words, with no long repeated passages."""
    rng = random.Random(seed)
    syllables = "an ble ción der en für ing lo mi ou que ré sch the ung".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def overlapping_texts(seed, count, alphabet="ab", max_fragment_length=40):
    """Generate texts over a small alphabet, with substrings repeated within and across texts."""
    rng = random.Random(seed)
    texts = [""]
    for _ in range(count):
        fragment = "".join(rng.choices(alphabet, k=rng.randint(0, max_fragment_length)))
        overlap = rng.choice(texts)[rng.randint(0, 9) :][: 3 * max_fragment_length]
        texts.append(
            rng.choice(
                [fragment, fragment + overlap, overlap + fragment, fragment[:5] * 12]
            )
        )
    return texts


def collect_sorted_rows(df, *columns):
    """Collect the given columns as sorted tuples, also converting nested structs such as spans."""

    def to_builtin(value):
        if isinstance(value, list):
            return [to_builtin(item) for item in value]
        return tuple(map(to_builtin, value)) if isinstance(value, tuple) else value

    return sort_null_safe(map(to_builtin, df.select(*columns).collect()))


def sort_null_safe(rows):
    """Sort rows deterministically, even if they contain nulls."""
    return sorted(rows, key=repr)


def runs(positions):
    """Merge a set of integers into maximal contiguous ``[start, stop)`` ranges."""
    starts = sorted(p for p in positions if p - 1 not in positions)
    stops = sorted(p + 1 for p in positions if p + 1 not in positions)
    return list(zip(starts, stops, strict=True))
