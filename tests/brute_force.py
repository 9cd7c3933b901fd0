"""Row-by-row Python reference implementations used to verify the Spark expressions."""

import json
import re
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq


class JsonNumber(str):
    """The raw text of a JSON number."""


class JsonMembers(list):
    """A JSON object's key-value pairs in order, including duplicate keys."""


def integer(text) -> int | None:
    if (
        isinstance(text, str)
        and re.fullmatch(r"-?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    return None


def amount(text) -> Decimal | None:
    match = isinstance(text, str) and re.fullmatch(
        r"(-?)([0-9]+(?:\.[0-9]+)?)(?:[eE]([+-]?[0-9]+))?", text
    )
    if not match:
        return None
    exponent = max(-500, min(500, int(match[3] or 0)))
    cents = int(Fraction(match[2]) * Fraction(10) ** exponent * 100 + Fraction(1, 2))
    return Decimal(f"{match[1]}{cents}") / 100 if cents < 10**18 else None


def _reject_constant(constant: str):
    raise ValueError(constant)


def parse_json_object(payload: bytes) -> JsonMembers | None:
    try:
        value = json.loads(
            payload.decode(),
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=_reject_constant,
            object_pairs_hook=JsonMembers,
        )
    except ValueError:
        return None
    return value if isinstance(value, JsonMembers) else None


def parse_transaction(payload: bytes) -> tuple | None:
    members = dict(parse_json_object(payload) or [])
    user_id = members.get("user_id")
    has_user_id = (
        isinstance(user_id, str)
        and user_id
        and (not isinstance(user_id, JsonNumber) or re.fullmatch(r"-?[0-9]+", user_id))
    )
    is_valid_user_id = has_user_id and not re.search("[\ud800-\udfff]", user_id)
    values = (
        user_id if is_valid_user_id else None,
        integer(members.get("timestamp")),
        amount(members.get("spend")),
    )
    return None if None in values else values


def _parse_duration(text: str) -> Fraction | None:
    unit_seconds = {"w": 604_800, "d": 86_400, "h": 3_600, "m": 60, "s": 1}
    if re.fullmatch(
        r"(?a)(|\d|\d\d|\d{1,9}:\d\d|\d{1,9}:\d\d:\d\d):\d\d(\.\d+)?", text
    ):
        return sum(
            Fraction(n or 0) * unit
            for n, unit in zip(
                reversed(text.split(":")), reversed(unit_seconds.values())
            )
        )
    pair_pattern = r"([0-9]{1,9}(?:\.[0-9]+)?) *([A-Za-z]+)"
    if not re.fullmatch(rf"{pair_pattern}(?: *[,/]? *{pair_pattern})*", text):
        return None
    pairs = re.findall(pair_pattern, text.lower())
    long_names = "wk week dy day hr hour min minute sec second".split()
    units_valid = all(
        unit in unit_seconds or unit.removesuffix("s") in long_names
        for _, unit in pairs
    )
    units_in_order = re.fullmatch("w?d?h?m?s?", "".join(unit[0] for _, unit in pairs))
    return (
        sum(Fraction(n) * unit_seconds[unit[0]] for n, unit in pairs)
        if units_valid and units_in_order
        else None
    )


def parse_bound(text: str, now_s: int) -> int | None:
    text = text.strip(" ")
    if re.fullmatch(r"-?[0-9]{1,18}", text):
        return int(text)
    if (duration_s := _parse_duration(re.sub(r"\A[+-]? *", "", text))) is not None:
        return now_s + (-1 if text[0] == "-" else 1) * int(duration_s)
    if re.fullmatch(
        r"(?a)\d{8}T\d{6}Z|\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?",
        text,
    ):
        try:
            timestamp = datetime.fromisoformat(text.replace("T24", "T99")).replace(
                microsecond=0
            )
        except ValueError:
            return None
        return int(
            (
                timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
                - datetime.fromtimestamp(0, UTC)
            ).total_seconds()
        )
    return None


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_complete_events(data_dir: str) -> list[dict]:
    return [row for row in table(data_dir, "spend_events") if None not in row.values()]


def expected_ledger(data_dir: str) -> list[dict]:
    windows = {
        run["batch_id"]: range(run["from_s"] + 1, run["to_s"])
        for run in table(data_dir, "batch_runs")
    }
    return [
        row
        for row in read_complete_events(data_dir)
        if row["epoch_s"] in windows.get(row["batch_id"], ())
    ]


def group_by(rows: list[dict], key) -> dict:
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def utc_date(row: dict):
    return datetime.fromtimestamp(row["epoch_s"], UTC).date()
