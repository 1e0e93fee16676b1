"""Small random tables covering edge cases: orphans, ties, boundary values, duplicates, hot keys and corrupt CSV lines.

All names, addresses, comments and corrupt values are synthetic. Values come from short lists to force collisions.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

from courselake.schema import LESSON_TYPES, LEVELS, STATUSES, STORED_TABLES
from tests.support import parse_utc

NAMES = "Brelina Tavorin|tavorin  BRELINA| Brelina Tavorim |Bré́lina Tav|Zé 𝒜na|zé  𝒜na|--|Ana".split(
    "|"
)
TITLES = 'Ateliê de luz|ATELIÊ|atelie|Ateliê à mão|Com "aspas", e\nquebra| SQL |SQL|SQL|a\rb'.split(
    "|"
)
COMMENTS = [
    None,
    "",
    "  ",
    "O áudio falha. A edição ajuda!",
    "👍",
    "O áudio é ótimo",
    'Diz "sim",\ne não',
    "x " * 3000,
]
AMOUNTS = [
    Decimal(text)
    for text in "0.00 0.01 0.03 0.25 15.92 15.91 18.90 18.91 19.90 19.91 99999999.99".split()
]
DAYS = list(
    map(
        date.fromisoformat,
        "2022-06-30 2023-12-31 2024-01-01 2024-02-28 2024-02-29 2024-08-31".split(),
    )
)
TIME_GAPS = [
    timedelta(seconds=n)
    for n in (0, 1, 1799, 1800, 1801, 3600, 3601, 86399, 86400, 86401)
]
CORRUPT_FIELDS = [
    *(
        "",
        '""',
        " ",
        '"  "',
        "\t",
        "NULL",
        "-",
        "-0",
        "007",
        "+1",
        " 1",
        "1.0",
        "1e3",
        "٣",
        "-1",
        "0",
        "6",
        "32768",
    ),
    *(
        "2147483648",
        "9223372036854775808",
        "-9223372036854775808",
        "-0.004",
        "-0.005",
        "1.",
        ".5",
        "99999999.995",
    ),
    *(
        "true",
        "false",
        "TRUE",
        "t",
        "Ativa",
        "avançado",
        "a@b.c",
        "é@x.example",
        "a@x.example\n",
        "USER3@X.example",
    ),
    *(
        "0000-01-01",
        "0001-01-01",
        "1899-12-31",
        "2023-02-29",
        "2024-09-01",
        "2024-1-5",
        "2024-01-01 24:00:00",
    ),
    *(
        "1582-10-10 00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00",
        "é" * 100,
        "é" * 101,
        "x" * 80 + "   ",
    ),
    *(
        '"a,""b"""',
        'a"b',
        '"a"b',
        '"open',
        '"two\nlines"',
        "a\rb",
        "\ufeff1",
        "back\\slash",
    ),
]


def build_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = _generate_stored_tables(rng, ids=range(1, 400), size=1.0)
    return tables | {
        "linhas_csv": _generate_csv_lines(rng, tables),
        **_generate_feeds(rng, tables),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return (
        parse_utc(rng.choice(["2024-08-31 23:30:00", "2024-09-15 23:59:59"]))
        + rng.choice(TIME_GAPS)
        + rng.choice(TIME_GAPS[:5])
    )


def _generate_stored_tables(
    rng: random.Random, ids: range, size: float, orphans: bool = True
) -> dict[str, list[tuple]]:
    def sample_ids(n: int) -> list[int]:
        return [ids[0], *rng.sample(ids[1:], max(round(n * size), 1) - 1)]

    def with_orphan_id(parent_ids: list[int]) -> list[int]:
        return [*parent_ids, -7] if orphans else parent_ids

    def sample_pairs(
        left: list[int], right: list[int], n: int
    ) -> list[tuple[int, tuple[int, int]]]:
        all_pairs = list(product(left, right))
        all_pairs.sort(key=lambda pair: rng.random() * (0.2 if ids[0] in pair else 1))
        return list(zip(sample_ids(n), all_pairs))

    categories = sample_ids(4)
    instructors = sample_ids(6)
    courses = sample_ids(16)
    students = sample_ids(40)
    modules = sample_pairs(with_orphan_id(courses[:12]), [1, 2, 5, 9], 24)
    lessons = sample_pairs(with_orphan_id([i for i, _ in modules]), [1, 3, 4], 45)
    enrollments = sample_pairs(
        with_orphan_id(students[:34]), with_orphan_id(courses[:-3] or courses), 130
    )
    progress = sample_pairs(
        with_orphan_id([i for i, _ in enrollments[:14]]),
        with_orphan_id([i for i, _ in lessons]),
        390,
    )
    choice = rng.choice

    def make_enrollment_row(row_id: int, student_id: int, course_id: int) -> tuple:
        start_date = choice(DAYS)
        end_date = choice(
            [
                None,
                start_date,
                start_date + timedelta(days=1),
                start_date + timedelta(days=400),
            ]
        )
        return (
            row_id,
            student_id,
            course_id,
            start_date,
            end_date,
            choice(STATUSES),
            choice(AMOUNTS),
        )

    def make_progress_row(row_id: int, pair: tuple[int, int]) -> tuple:
        is_completed = rng.random() < 0.75
        minutes = choice([0, 5, 6, 2**31 - 1] if orphans else [0, 5])
        return (
            row_id,
            *pair,
            is_completed,
            (
                _random_timestamp(rng) - timedelta(days=choice([0, 29, 30, 300]))
                if is_completed
                else None
            ),
            minutes,
        )

    def make_student_row(row_id: int) -> tuple:
        birth_date = choice(
            [date(1900, 1, 1), *(date(1990, 1, day) for day in range(1, 9))]
        )
        name = choice(NAMES)
        local_part = choice([f"user{row_id}", f"Box{row_id % 9}+{row_id}"])
        return (
            row_id,
            name,
            f"{local_part}@x.example",
            birth_date,
            _random_timestamp(rng),
        )

    return {
        "categorias": [
            (i, choice(["Foto", "foto", "Brelina"]) + str(i), choice(COMMENTS))
            for i in categories
        ],
        "instrutores": [
            (i, choice(NAMES), f"user{i}@x.example", "\t", choice(COMMENTS))
            for i in instructors
        ],
        "cursos": [
            (
                i,
                choice(TITLES),
                None,
                choice(with_orphan_id(categories)),
                choice(with_orphan_id(instructors)),
            )
            + (choice(AMOUNTS), 1, choice(LEVELS), _random_timestamp(rng))
            for i in courses
        ],
        "modulos": [
            (i, course_id, choice(TITLES), order, None)
            for i, (course_id, order) in modules
        ],
        "aulas": [
            (
                i,
                module_id,
                choice(TITLES),
                order,
                choice([5, 32767]),
                choice(LESSON_TYPES),
            )
            for i, (module_id, order) in lessons
        ],
        "alunos": [make_student_row(i) for i in students],
        "matriculas": [make_enrollment_row(i, *pair) for i, pair in enrollments],
        "progresso_aulas": [make_progress_row(i, pair) for i, pair in progress],
        "avaliacoes": [
            (
                i,
                (
                    choice(with_orphan_id([enrollment_id] * 9))
                    if i == ids[0]
                    else enrollment_id
                ),
                choice(with_orphan_id([course_id] * 5)),
            )
            + (
                choice([1, 4, 4, 5, 5, 5]),
                choice(COMMENTS),
                parse_utc(choice(["2023-12-31 23:59:59", "2024-01-01"])),
            )
            for i, (enrollment_id, (_, course_id)) in zip(sample_ids(60), enrollments)
        ],
    }


def _format_csv_field(rng: random.Random, value: object) -> str:
    if value is None:
        return rng.choice(["", '""'])
    text = (
        value.strftime("%Y-%m-%d %H:%M:%S")
        if isinstance(value, datetime)
        else str(value)
    )
    text = text.lower() if isinstance(value, bool) else text
    must_quote = "," in text or '"' in text
    return (
        '"' + text.replace('"', '""') + '"'
        if must_quote or rng.random() < 0.2
        else text
    )


def _generate_csv_lines(
    rng: random.Random, stored_tables: dict[str, list[tuple]]
) -> list[tuple]:
    """Generate CSV batches that each contain a small, self-contained dataset. Every third batch is left uncorrupted."""
    lines = []
    for lote_id in range(1, 46):
        is_clean = lote_id % 3 == 0
        first_id = 1000 * (lote_id - 1 if lote_id % 15 == 2 else lote_id)
        batch = []
        for table_name, rows in _generate_stored_tables(
            rng, range(first_id, first_id + 400), size=0.05, orphans=False
        ).items():
            for row in rows:
                fields = [_format_csv_field(rng, value) for value in row]
                while not is_clean and rng.random() < (
                    0.6 if lote_id % 3 == 1 else 0.08
                ):
                    i = rng.randrange(len(fields))
                    corrupt_field = rng.choice(CORRUPT_FIELDS)
                    stored_field = _format_csv_field(
                        rng, rng.choice(stored_tables[table_name])[i]
                    )
                    fields[i] = rng.choice([corrupt_field, corrupt_field, stored_field])
                batch.append((table_name, ",".join(fields)))
        if not is_clean:
            table_name, text = rng.choice(batch)
            bad_lines = [
                (table_name, variant)
                for variant in (text, text[:-9], text + ",", None, "")
            ] + [(table_name.upper(), text)]
            batch += rng.sample(
                [
                    *bad_lines,
                    (table_name, ",".join(STORED_TABLES[table_name].columns)),
                    ("", text),
                    ("a/b=c", text),
                ],
                3,
            )
        lines += [(lote_id, *line) for line in batch]
    rng.shuffle(lines)
    return [
        (i * 3 - 100, *line, _random_timestamp(rng)) for i, line in enumerate(lines)
    ]


def _generate_feeds(
    rng: random.Random, stored_tables: dict[str, list[tuple]]
) -> dict[str, list[tuple]]:
    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.08 else value

    enrollment_ids = (
        [1] * 15
        + [row[0] for row in stored_tables["matriculas"][:30]]
        + [901, 902, 903]
    )
    lesson_ids = [1] * 5 + [row[0] for row in stored_tables["aulas"][:25]] + [-7]
    changes, submissions = [], []
    for change_id in rng.sample(range(-40_000, 200_000), 150):
        operation = rng.choice(["insert", "update", "update", "delete"])
        values = (
            *rng.choice(stored_tables["matriculas"])[1:6],
            rng.choice(AMOUNTS[:2]),
        )
        values = [
            None if operation == "delete" else maybe_null(value) for value in values
        ]
        changes.append(
            (
                change_id,
                operation,
                rng.choice(enrollment_ids),
                *values,
                _random_timestamp(rng),
                _random_timestamp(rng),
            )
        )
    for submission_id in rng.sample(range(-50, 5000), 600):
        is_completed = rng.random() < 0.5
        completed_at = (
            _random_timestamp(rng) if is_completed == (rng.random() < 0.9) else None
        )
        pair = rng.choice([*enrollment_ids, 999]), rng.choice(lesson_ids)
        values = (
            *pair,
            is_completed,
            completed_at,
            rng.choice([-1, 0, 5, 5, 6]),
            _random_timestamp(rng),
        )
        submissions.append(
            (submission_id, *map(maybe_null, values), _random_timestamp(rng))
        )
    feeds = {"matriculas_mudancas": changes, "progresso_envios": submissions}
    for rows in feeds.values():
        rows += rng.choices(rows, k=40) + [rows[0]] * 20
        rng.shuffle(rows)
    return feeds
