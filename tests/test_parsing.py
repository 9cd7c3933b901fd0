"""Tests for parsing numbers, JSON payloads, CSV lines and user-entered time bounds. All corrupt input is synthetic."""

import csv
import io
import random
from decimal import Decimal

from pyspark.sql import functions as F

from spendline.functions.csv_text import parse_csv_line
from spendline.functions.numbers import parse_amount, parse_integer
from spendline.operators.messages import decode_messages, profile_payload_layouts
from spendline.operators.requests import resolve_requests
from spendline.plans import messaging
from tests import brute_force
from tests.support import make_df

NOW_S = 1_704_103_200

PAYLOADS = [
    '{"timestamp": 5, "user_id": "u1", "spend": 20.5}',
    '{"timestamp":-0,"user_id":-0,"spend":-1.005}',
    '{"spend":"1E+2","user_id":" a\\"b\\\\ \\u00fc\\ud83d\\uded2\\n","timestamp":"007"}',
    '{"timestamp":5,"user_id":"u1","spend":1,"z":{"spend":2,"l":[1,"]",null,true]},"spend":2.004999999999999999999}',
    ' {\n\t"time\\u0073tamp" : 9223372036854775807 ,\r\n "user_id" : 123456789012345678901234 , "spend" : 5e-3 } ',
    '{"timestamp":5,"user_id":"1.5","spend":1,"end":true,"_spend":3}',
    '{"timestamp":5,"user_id":"who?_","spend":9999999999999999.994}',
]


def generate_mutations(seeds: list[str], tokens: list[str], count: int) -> list[str]:
    """Return the seed strings plus variants with up to three random edits each."""
    rng, variants = random.Random(1), set(seeds)
    while len(variants) < count:
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *tokens])
                + text[pos + rng.choice([0, 0, 1, 2]) :]
            )
        variants.add(text)
    return sorted(variants)


def evaluate_expression(spark, texts: list[str], expression) -> dict:
    return dict(
        make_df(spark, [(text,) for text in texts], "text string")
        .select("text", expression)
        .collect()
    )


def make_messages(spark, payloads: list[bytes]):
    return make_df(
        spark,
        [(seq, str(seq), 0, payload) for seq, payload in enumerate(payloads)],
        "topic_messages",
    )


def generate_corrupt_payloads() -> list[bytes]:
    tokens = [
        *"\"\\{}[]:,.-+eE019 \n\t_'",
        "null",
        "true",
        "NaN",
        "/**/",
        "\ufeff",
        "\x00",
        '"a":1,',
        ",{}",
        "}]",
    ]
    texts = generate_mutations(PAYLOADS, tokens, 12_000)
    texts += [
        "",
        "null",
        "1",
        '""',
        "{}",
        "{1:2}",
        "{},{}",
        "{}]",
        '{},{"end":true}]}',
        '{"a":"x\\12}',
        "[{}]",
    ]
    return [text.encode() for text in texts] + [
        PAYLOADS[0].encode().replace(b"u1", b"u\xff"),
        b"\xed\xa0\x80",
    ]


def test_number_parsing_matches_reference(spark):
    seeds = [
        "0",
        "-12.345",
        "1e3",
        "9223372036854775807",
        "-9223372036854775808",
        "9999999999999999.995",
        "0.005",
    ]
    texts = generate_mutations(seeds, [*"-+.eE0159 \n,", "٣"], 3_000)
    texts += [
        "1e-999999999",
        "1e2147483647",
        "0e99999999999999999999",
        "0." + "0" * 60 + "1e62",
        "NaN",
        "Infinity",
    ]
    actual = evaluate_expression(
        spark,
        texts,
        F.struct(parse_integer(F.col("text")), parse_amount(F.col("text"))),
    )
    assert actual == {
        text: (brute_force.integer(text), brute_force.amount(text)) for text in texts
    }


def test_payload_fields_resolve_by_name_using_last_duplicate_key(spark):
    decoded = decode_messages(
        make_messages(spark, [text.encode() for text in PAYLOADS])
    ).orderBy("seq")
    assert decoded.select("user_id", "epoch_s", "spend").collect() == [
        ("u1", 5, Decimal("20.50")),
        ("-0", 0, Decimal("-1.01")),
        (' a"b\\ ü🛒\n', 7, 100),
        ("u1", 5, 2),
        ("123456789012345678901234", 2**63 - 1, Decimal("0.01")),
        ("1.5", 5, 1),
        ("who?_", 5, Decimal("9999999999999999.99")),
    ]


def assert_decoded(row, payload: bytes) -> None:
    expected = brute_force.parse_transaction(payload)
    assert (row.user_id, row.epoch_s, row.spend) == (
        expected or (None, None, None)
    ), payload
    assert row.valid == (expected is not None) == (row.reason is None)


def test_corrupt_payload_decoding_matches_strict_parser(spark):
    payloads = generate_corrupt_payloads()
    rows = decode_messages(make_messages(spark, payloads).repartition(8)).collect()
    assert len(rows) == len(payloads)
    assert 500 < sum(row.valid for row in rows) < len(rows) - 500
    for row in rows:
        assert_decoded(row, payloads[row.seq])


def test_corrupt_payload_layouts_match_strict_parser(spark):
    payloads = generate_corrupt_payloads()
    for row in profile_payload_layouts(
        make_messages(spark, payloads).repartition(8)
    ).collect():
        members = brute_force.parse_json_object(payloads[int(row.topic)])
        assert (row.is_object, row.field_names) == (
            members is not None,
            ",".join(name for name, _ in members or []),
        )


def test_extracts_field_names_from_payload_with_very_long_number(spark):
    (row,) = profile_payload_layouts(
        make_messages(spark, [b'{"a": %s, "": 1}' % (b"7" * 1_500)])
    ).collect()
    assert (row.is_object, row.field_names) == (True, "a,")


def test_decodes_every_topic_message(spark, data_dir):
    payloads = {
        row["seq"]: row["payload"]
        for row in brute_force.table(data_dir, "topic_messages")
    }
    rows = messaging.decode_messages(spark, data_dir).collect()
    assert sorted(row.seq for row in rows) == sorted(payloads)
    for row in rows:
        assert_decoded(row, payloads[row.seq])


def test_long_escaped_string_is_parsed_unless_unterminated(spark):
    prefix = '{"memo":"' + '\\"1' * 300_000
    payloads = [
        f'{prefix}","timestamp":1,"user_id":"u1","spend":2}}'.encode(),
        prefix.encode(),
    ]
    assert [
        row.spend
        for row in decode_messages(make_messages(spark, payloads))
        .orderBy("seq")
        .collect()
    ] == [2, None]


def test_parse_csv_line_round_trips_fields_and_rejects_malformed_lines(spark):
    rng, expected = random.Random(2), {}
    for _ in range(1_500):
        fields = [
            "".join(rng.choices('a ,"\\🛒', k=rng.randrange(4)))
            for _ in range(rng.randint(1, 4))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="",
        ).writerow(fields)
        expected[buffer.getvalue()] = fields
    expected |= dict.fromkeys(
        ['a,"b', 'a,b"c', '"a"b,c', 'a, "b"', '"a" ,b', '"a\\"b"', '"""']
    )
    assert (
        evaluate_expression(spark, list(expected), parse_csv_line(F.col("text")))
        == expected
    )


def resolve_bound_texts(spark, texts: list) -> list:
    requests = make_df(
        spark,
        [(0, "sum", "u1", text, text, NOW_S, None) for text in texts],
        "api_requests",
    )
    return resolve_requests(requests.repartition(8)).collect()


def test_resolves_each_time_bound_format(spark):
    expected = {
        "0m": NOW_S,
        "-2h30m": NOW_S - 9_000,
        " +1.5H ": NOW_S + 5_400,
        "-1w 2d  3h4m5s": NOW_S - 788_645,
        "-90.9s": NOW_S - 90,
        "0.01m0.4s": NOW_S + 1,
        "0.01" + "6" * 60 + "7m": NOW_S + 1,
        "0.01" + "6" * 61 + "m": NOW_S,
        "-2 hours": NOW_S - 7_200,
        "- 1 WK, 2dys/3 Hr 4 minutes 5.5secs": NOW_S - 788_645,
        "1 h": NOW_S + 3_600,
        "1:30": NOW_S + 90,
        "-:99.9": NOW_S - 99,
        "100:00:01": NOW_S + 360_001,
        "-2:04:13:02.266": NOW_S - 187_982,
        "2018": 2018,
        "-6": -6,
        "2018-08-19": 1_534_636_800,
        "2018-08-19T01:06:28-07:00": 1_534_665_988,
        "2018-08-19T08:06:28.999": 1_534_665_988,
        "20180819T080628Z": 1_534_665_988,
        "1969-12-31T23:59:59.5Z": -1,
    }
    expected |= dict.fromkeys(["", "-", "-h", "30m2h", "1h1h", "1h\n", "1" * 19])
    expected |= dict.fromkeys(
        ["1hs", "1ms", "1h,", "1h,,2m", "1:3", "100:30", "1:2:03", "1:00:00:00:00"]
    )
    expected |= dict.fromkeys(["2023-02-29", "2024-01-01T24:00:00"])
    assert {
        row.from_expr: row.from_s for row in resolve_bound_texts(spark, list(expected))
    } == expected


def test_missing_time_bounds_default_to_last_hour(spark):
    (row,) = resolve_bound_texts(spark, [None])
    assert (row.from_s, row.to_s, row.accepted) == (NOW_S - 3_600, NOW_S, True)


def test_fuzzed_time_bounds_match_reference_parser(spark):
    seeds = [
        "-1w2.5d 3h4.25m5s",
        "+999999999W",
        "-0.7h",
        "1729421283",
        "2024-02-29",
        "20241020T104803Z",
    ]
    seeds += [
        "2024-10-20T03:48:03.75-07:30",
        "0001-01-01T00:00:00+23:59",
        "2024-12-31T23:59:59Z",
    ]
    seeds += ["-2 weeks, 3 dy/4.5 HOURS 6 mins", "1 second", "-1:30", "2:04:13:02.5"]
    for row in resolve_bound_texts(
        spark, generate_mutations(seeds, [*",/-+.: 0123569wdhmsHTZ", "−"], 6_000)
    ):
        assert (
            row.from_s == row.to_s == brute_force.parse_bound(row.from_expr, NOW_S)
        ), row.from_expr
