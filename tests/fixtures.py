"""Small hand-made inputs with known answers."""

from pyspark.sql import types as T

DUMP_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("dump_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Five pages: nine links resolve to seven edges; D and E are dangling.
GOLDEN_LINES = [
    "<page><title>A</title><text>apple banana [[B]] [[B]] [[C]]</text></page>",
    "<page><title>B</title><text>apple Apple [[C]] [[Missing]]</text></page>",
    "<page><title>C</title><text>banana cherry [[A]] [[C]] [[D]]</text></page>",
    "<page><title>D</title><text>apple apple</text></page>",
    "<page><title>E</title><text>cherry [[A|alias]]</text></page>",
]

# Ranks after 1, 2, 3 and 10 iterations, from exact fractions.
GOLDEN_RANKS = {
    1: {"A": 0.773333333, "B": 1.056666667, "C": 1.906666667, "D": 0.773333333, "E": 0.490000000},
    2: {"A": 0.904988889, "B": 0.802988889, "C": 2.022266667, "D": 0.904988889, "E": 0.364766667},
    3: {"A": 0.938834000, "B": 0.878685481, "C": 1.877788074, "D": 0.938834000, "E": 0.365858444},
    10: {"A": 0.912424861, "B": 0.884806441, "C": 1.922710777, "D": 0.912424861, "E": 0.367633061},
}

GOLDEN_INDEX = {
    "A": ["C", "E"],
    "Apple": ["B"],
    "B": ["A"],
    "C": ["A", "B", "C"],
    "D": ["C"],
    "Missing": ["B"],
    "alias": ["E"],
    "apple": ["A", "B", "D"],
    "banana": ["A", "C"],
    "cherry": ["C", "E"],
}


def dump_frame(spark, lines, dump_file="dumps/test.xml", fetched=None):
    import datetime

    base = datetime.datetime(2026, 1, 1)
    rows = []
    for i, value in enumerate(lines):
        at = fetched[i] if fetched is not None else base + datetime.timedelta(hours=i)
        rows.append((i, dump_file, i + 1, at, value))
    return spark.createDataFrame(rows, DUMP_SCHEMA)

EDGE_CASE_TAIL_LINKS = [
    ("[[B]] [[B]]", ["B", "B"]),
    ("[[B|label]]", ["B|label"]),
    ("[[B#History]]", ["B#History"]),
    ("[[b]] [[ B ]]", ["b", " B "]),
    ("[[File:x|see [[B]] too]]", ["File:x|see ", "B"]),
    ("[[B[[C]]", ["B", "C"]),
    ("[[B", ["B</text></page>"]),
    ("[[[B]]]", ["[B"]),
    ("[[]] x", [""]),
    ("[[C#]]", ["C#"]),
]
