"""Generate small test tables covering the edge cases that real data may contain.

All names and malformed CSV text are synthetic.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import INF, NAN, add_file

HEADER = "sepal_length,sepal_width,petal_length,petal_width,species"
CLASS_CENTRES = {
    "alba": (5.0, 3.4, 1.5, 0.3),
    "rubra": (5.9, 2.7, 4.3, 1.3),
    "× mixta": (6.6, 3.0, 5.6, 2.1),
}

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_NAMES = [
    "",
    " ",
    "alba ",
    "Alba",
    'a "b", c',
    "two\nlines",
    "two\r\nlines",
    "back\\",
    "NULL",
    "～",
    "\U0001f33c",
]
INVALID_NUMBERS = [None, NAN, INF, -INF]
START = datetime(2024, 12, 30, 23, 59, 59, 999_999)

EDGE_CASE_LINES = [
    "",
    " ",
    HEADER,
    '"sepal_length",sepal_width,petal_length,petal_width,species',
    ",,,,",
    '"","","","",""',
    '"1.5"," 2 ",+.5,-3.,"a, ""b"""',
    '1,2,3,4,""""',
    "1e3,1E-2,1e+2, 7 , padded ",
    "1e999,0,-0,00012,alba",
    "1,2,3,4,alba\r",
    "1,2,3,4,al\u2028ba",
    "1,2,3,4,back\\",
    "1,2,3,4,\U0001f33c",
    '1,2,3,4,"\U0001f33c"',
    " ,2,3,4,alba",
    "\t1,2,3,4,alba",
    "1d,2,3,4,alba",
    "0x10,2,3,4,alba",
    "١,2,3,4,alba",
    "NaN,2,3,4,alba",
    "1,Infinity,3,4,alba",
    ".,2,3,4,alba",
    "1e,2,3,4,alba",
    '"1,5",2,3,4,alba',
    '"1""",2,3,4,alba',
    '1,2,3,4,"unclosed',
    '1,2,3,4,in"side',
    '1,2,3,4,"closed"early',
    '1,2,3,4, "spaced"',
    '1,2,3,4,"',
    "1,2,3,4",
    "1,2,3,4,alba,",
    "1;2;3;4;alba",
    '1,2,3,4,"' + 'long, ""text"" ' * 5000 + '"',
    "1," * 20_000,
]


def _measure(
    random: Random, species: str | None, spoil: float = 0.02
) -> list[float | None]:
    centre = CLASS_CENTRES.get(species) or random.choice(list(CLASS_CENTRES.values()))
    values = [round(random.gauss(mean, 0.3), random.choice([1, 2])) for mean in centre]
    return [
        (
            random.choice([*INVALID_NUMBERS, 0.0, -0.0])
            if random.random() < spoil
            else value
        )
        for value in values
    ]


def flowers(random: Random) -> list[tuple]:
    common_rows = [
        (*_measure(random, name), name)
        for name in random.choices([*CLASS_CENTRES, None], [9, 9, 9, 1], k=420)
    ]
    rare_rows = [
        (*_measure(random, name, spoil=0), name)
        for name in EDGE_CASE_NAMES
        for _ in range(2)
    ]
    rows = common_rows + rare_rows + [(*CLASS_CENTRES["alba"], "alba")] * 150
    flower_ids = [-(2**63), 2**63 - 1, *random.sample(range(-500, 5000), len(rows) - 2)]
    site_ids = [
        random.choice([None, 1, 1, 1, 2, 3, random.randrange(4, 200)]) for _ in rows
    ]
    return [
        (flower_id, *row, site_id)
        for flower_id, row, site_id in zip(flower_ids, rows, site_ids)
    ]


def csv_lines(random: Random) -> list[tuple]:
    valid_lines = [
        ",".join([*map(str, _measure(random, name, spoil=0)), name])
        for name in random.choices([*CLASS_CENTRES], k=30)
    ]
    lines_by_file = {
        -1: [HEADER, *valid_lines, *EDGE_CASE_LINES, *valid_lines],
        2: [",".join(f'"{name}"' for name in HEADER.split(",")), *EDGE_CASE_LINES],
        3: [HEADER],
        4: ["", HEADER, *valid_lines],
        5: ['a,"b', "1,2"],
        6: ["\ufeff" + HEADER, *valid_lines],
        7: [HEADER + " ", *valid_lines],
        8: [
            ' a,,"c,""d""",a,empty',
            "1,2.5,x, +3 ,",
            '-4,7,8,"9",""',
            "1,2",
            ' a,,"c,""d""",a,empty',
        ],
        9: ['""', "1", "", '""', " "],
        10: valid_lines,
    }
    rows = [
        (file_id, 3 * index - 2, line)
        for file_id, lines in lines_by_file.items()
        for index, line in enumerate(lines)
    ]
    return rows + [
        (11, 700_000 * index + 5, line)
        for index, line in enumerate([HEADER, *valid_lines[:5], HEADER])
    ]


def readings(random: Random) -> list[tuple]:
    rows = []
    for reading_id in range(-5, 300):
        values = _measure(random, None, spoil=0.04)
        values[reading_id % 4] = random.choice(
            [values[reading_id % 4]] * 12 + [-1.0, 55.0, 1e120]
        )
        measured_at = random.choice(
            [None, *[START + timedelta(days=random.randrange(6))] * 9]
        )
        received_at = START + timedelta(
            days=random.choice([0, 1, 2, 40]), microseconds=random.randrange(2)
        )
        flower_id = random.choice(
            [7, random.randrange(-20, 100), random.randrange(20) * 2**58]
        )
        rows.append(
            (
                reading_id,
                flower_id,
                *values,
                random.choice([None, 1, 1, 2, 3]),
                measured_at,
                received_at,
            )
        )
    return rows + random.choices(rows, k=30) + rows[:1] * 100


def determinations(random: Random) -> list[tuple]:
    rows = [
        (
            determination_id,
            random.choice(
                [7, random.randrange(-20, 120), random.randrange(20) * 2**58]
            ),
            random.choice(
                [*CLASS_CENTRES] * 8 + [None] * 4 + EDGE_CASE_NAMES + ["unheard of"]
            ),
            START + timedelta(microseconds=random.randrange(3)),
        )
        for determination_id in range(250)
    ]
    return rows + random.choices(rows, k=30)


def runs(_random: Random) -> list[tuple]:
    classes = [*CLASS_CENTRES]
    next_day = START + timedelta(days=1)
    return [
        (1, 1, "logreg", START, classes, {"reg_param": 0.01}),
        (2, 1, "logreg", START, classes[::-1], {"reg_param": NAN, "elastic_net": 7.0}),
        (
            3,
            1,
            "tree",
            next_day,
            classes,
            {"max_depth": 99, "impurity": "GINI", "min_leaf_rows": 0},
        ),
        (4, 1, "tree", START, classes, {"max_depth": 2}),
        (5, 1, "forest", None, classes, {"num_trees": 3}),
        (6, 2, "bayes", START, ["", ' a "b",\nc '], {"smoothing": 0.5}),
        (7, 2, "", START, ["alba", None, "rubra", "alba"], None),
        (8, 2, "Bayes/..", START, [], None),
        (20, 2, "bayes", next_day, classes, {"smoothing": 2.0}),
        (-30, -3, "perceptron", START, classes, {"hidden_layers": [3, None]}),
        (9, -3, "tree", None, classes, None),
    ]


def run_results(random: Random) -> list[tuple]:
    """Generate scored rows. Runs 20 and -30 have none, run 9 has no TEST rows, and run 10 is missing from ``runs``."""
    edge_case_numbers = [*INVALID_NUMBERS, -1.0, 0.5, 3.0, -0.0, 1e18]
    edge_case_arrays = [
        None,
        [],
        [1.0],
        [0.5, None, 0.5],
        [NAN, 0.5, 0.5],
        [INF, 0, 0],
        [-0.5, 1.5, -0.0],
        [0.25] * 4,
    ]
    rows = []
    for run_id in range(1, 11):
        for sample_id in random.sample(
            range(400 if run_id == 1 else 90), 350 if run_id == 1 else 70
        ):
            scores = [
                random.choice([1, 2, random.random()]) + 2 * (label == sample_id % 3)
                for label in range(3)
            ]
            random.shuffle(scores if random.random() < 0.3 else [])
            row = [
                float(sample_id % 3),
                float(scores.index(max(scores))),
                [value / sum(scores) for value in scores],
            ]
            for index, choices in enumerate(
                [edge_case_numbers, edge_case_numbers, edge_case_arrays]
            ):
                row[index] = (
                    random.choice(choices) if random.random() < 0.12 else row[index]
                )
            dataset_type = (
                "TRAIN"
                if run_id == 9
                else random.choice(["TRAIN", "TEST", "TEST", "TEST", "test", ""])
            )
            rows.append(
                (run_id, sample_id, *_measure(random, None), *row, dataset_type)
            )
    return rows + random.choices(rows, k=80) + rows[:1] * 200


def embeddings(random: Random) -> list[tuple]:
    invalid_vectors = [
        None,
        [],
        [1.0],
        *([0.5, 1.0, value, 0.0, 2.0] for value in INVALID_NUMBERS),
    ]
    rows = []
    for row_id in range(120):
        label = random.choice([-4, 0, 0, 9, None])
        vector = [
            random.gauss(label or 0, 2),
            1.0,
            random.random(),
            random.gauss(-(label or 0), 2),
            0.0,
        ]
        rows.append(
            (
                row_id,
                random.choice(invalid_vectors) if row_id % 6 == 0 else vector,
                label,
            )
        )
    return rows


TABLES = (flowers, csv_lines, readings, determinations, runs, run_results, embeddings)


def write_all_tables(output_dir: Path, seed: int = 1, file_count: int = 3) -> None:
    for generate_table in TABLES:
        random = Random(seed)
        rows = generate_table(random)
        random.shuffle(rows)
        for file_index in range(file_count):
            add_file(output_dir, generate_table.__name__, rows[file_index::file_count])
