"""Reference implementations of scalar parsing, normalisation, string similarity and hashing."""

import hashlib
import math
import re
import unicodedata
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache

MONTHS = (
    "January February March April May June July August September October November December"
).split()


def normalize_whitespace(text: str) -> str:
    return " ".join(text.split())


def parse_number(text: str | None, commas: bool = False) -> float | None:
    text = (text or "").replace(",", "" if commas else ",").strip()
    if not text or not set(text) <= set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


@cache
def parse_date(text: str | None) -> datetime | None:
    patterns = (
        r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)(?: (?P<time>\d\d:\d\d:\d\d))?",
        r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4}|\d\d)",
        r"(?P<d>\d\d?)/(?P<m>\d\d?)/(?P<y>\d{4})",
        r"(?P<m>[a-z]+) (?P<d>\d\d?), (?P<y>\d{4})",
    )
    month_numbers = {
        name.lower()[:size]: n for n, name in enumerate(MONTHS, 1) for size in (3, 9)
    }
    for pattern in patterns:
        if match := re.fullmatch(pattern, (text or "").strip().lower(), re.ASCII):
            year = int(match["y"]) + (2000 if len(match["y"]) == 2 else 0)
            time_parts = (match.groupdict().get("time") or "0").split(":")
            try:
                return datetime(
                    year,
                    *map(
                        int,
                        [
                            month_numbers.get(match["m"], match["m"]),
                            match["d"],
                            *time_parts,
                        ],
                    ),
                )
            except ValueError:
                continue
    return None


@cache
def clean_place(name: str | None, saints: bool = False) -> str:
    text = (name or "").casefold()
    if saints:
        text = re.sub(
            r"(?<![^\W_])st(a?)\.", lambda m: "santa" if m[1] else "san", text
        )
    stop_words = "city of|city|brgy.|barangay|region|province of|municipality of".split(
        "|"
    )
    for pattern in (r"\(.*\)", *stop_words, r"[-*,.]"):
        text = re.sub(pattern, "", text)
    decomposed = unicodedata.normalize("NFKD", text)
    text = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
    for value, numeral in enumerate(
        "i ii iii iv v vi vii viii ix x xi xii xiii".split(), 1
    ):
        text = re.sub(rf"\s{numeral}(\s|\Z)", f" {value}", text)
    return text.strip()


def common_subsequence(a: str, b: str) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(prev_row[j + 1], row[j]))
    return row[-1]


@cache
def ratio(a: str, b: str) -> float:
    return 200 * common_subsequence(a, b) / (len(a) + len(b)) if a or b else 100.0


@cache
def gestalt(a: str, b: str) -> float:
    def count_matches(a: str, b: str) -> int:
        for size in range(min(len(a), len(b)), 0, -1):
            for i in range(len(a) - size + 1):
                if (j := b.find(a[i : i + size])) >= 0:
                    return (
                        count_matches(a[:i], b[:j])
                        + size
                        + count_matches(a[i + size :], b[j + size :])
                    )
        return 0

    return 1.0 if a == b else 2 * count_matches(a, b) / (len(a) + len(b))


def partial_ratio(a: str, b: str) -> float:
    scores = []
    for short, long in ((a, b), (b, a)):
        if len(short) <= len(long):
            starts = range(1 - len(short), len(long))
            scores += [
                ratio(short, long[max(start, 0) : start + len(short)])
                for start in starts
            ]
    return max(scores)


@cache
def weighted(a: str, b: str) -> float:
    a, b = (
        "".join(c if c.isalnum() else " " for c in text.lower()).strip()
        for text in (a, b)
    )
    if not a or not b:
        return 0.0
    tokens_a = sorted(a.split())
    tokens_b = sorted(b.split())
    shared = sorted(set(tokens_a) & set(tokens_b))
    length_ratio = max(len(a), len(b)) / min(len(a), len(b))
    if length_ratio < 1.5:
        shared_text = " ".join(shared)
        all_a, all_b = (
            " ".join(shared + sorted(set(t) - set(shared)))
            for t in (tokens_a, tokens_b)
        )
        pairs = [
            (" ".join(tokens_a), " ".join(tokens_b)),
            (shared_text, all_a),
            (shared_text, all_b),
            (all_a, all_b),
        ]
        scaled_scores = [0.95 * ratio(*pair) for pair in pairs]
    else:
        scale = 0.6 if length_ratio > 8 else 0.9
        token_score = (
            100 if shared else partial_ratio(" ".join(tokens_a), " ".join(tokens_b))
        )
        scaled_scores = [scale * partial_ratio(a, b), 0.95 * scale * token_score]
    return round(max(ratio(a, b), *scaled_scores), 6)


def record_hash(row: dict) -> str:
    count = Decimal(repr(row["item_count"])).quantize(
        Decimal("1e-6"), ROUND_HALF_UP, Context(400)
    )
    timestamp = row["start_date"] and row["start_date"].isoformat(" ", "seconds")
    key_columns = (
        "province",
        "municipality_city",
        "barangay",
        "activity",
        "materials_service",
    )
    fields = [timestamp, *[row[name] for name in key_columns], format(count, "f")]
    return hashlib.sha256(
        "|".join(field or "" for field in fields).encode()
    ).hexdigest()
