"""Test data for a small course platform. All people are fictional.

The rows satisfy every schema constraint and are few enough to compute the expected reports by hand.
"""

from datetime import date
from decimal import Decimal

from tests.support import parse_utc

DEFAULT_TIMESTAMP = parse_utc("2024-01-01")
BIRTH_DATE = date(1990, 5, 17)

TABLE_ROWS = {
    "categorias": [(1, "Dados", None), (2, "Mobile", None), (3, "Carreira", "")],
    "instrutores": [
        (i, name, f"teacher{i}@school.example", "Dados", None)
        for i, name in enumerate(["Ana", "Ana", "Caio", "Duda"], 1)
    ],
    "alunos": [
        (i, name, f"student{i}@school.example", BIRTH_DATE, DEFAULT_TIMESTAMP)
        for i, name in enumerate(["Bia", "Davi", "Eva", "Gil"], 1)
    ],
    "cursos": [
        (1, "SQL", None, 1, 1, Decimal("100.00"), 8, "iniciante", DEFAULT_TIMESTAMP),
        (2, "SQL", None, 1, 2, Decimal("50.25"), 8, "avancado", DEFAULT_TIMESTAMP),
        (
            3,
            "Formação Kotlin",
            None,
            2,
            3,
            Decimal("0.00"),
            8,
            "intermediario",
            DEFAULT_TIMESTAMP,
        ),
        (4, "Spark", None, 1, 3, Decimal("200.00"), 8, "iniciante", DEFAULT_TIMESTAMP),
    ],
    "modulos": [
        (1, 1, "M1", 2, None),
        (2, 1, "M2", 1, None),
        (3, 2, "M3", 1, None),
        (4, 3, "M4", 1, None),
    ],
    "aulas": [
        (1, 1, "A1", 1, 10, "video"),
        (2, 2, "A2", 2, 10, "texto"),
        (3, 2, "A3", 1, 10, "quiz"),
        (4, 3, "A4", 1, 10, "video"),
        (5, 4, "A5", 1, 10, "video"),
    ],
    "matriculas": [
        (1, 1, 1, date(2024, 1, 10), date(2024, 2, 29), "concluida", Decimal("100.00")),
        (2, 2, 1, date(2023, 12, 31), date(2024, 2, 28), "concluida", Decimal("80.50")),
        (3, 3, 1, date(2024, 1, 20), None, "cancelada", Decimal("90.00")),
        (4, 1, 2, date(2024, 3, 5), None, "ativa", Decimal("50.25")),
        (5, 2, 4, date(2024, 3, 6), None, "ativa", Decimal("200.00")),
        (6, 3, 4, date(2024, 8, 1), None, "concluida", Decimal("10.00")),
    ],
    "progresso_aulas": [
        (1, 1, 1, True, DEFAULT_TIMESTAMP, 10),
        (2, 1, 2, True, DEFAULT_TIMESTAMP, 10),
        (3, 1, 3, False, None, 4),
        (4, 2, 1, False, None, 0),
        (5, 4, 4, True, DEFAULT_TIMESTAMP, 10),
        (6, 4, 1, True, DEFAULT_TIMESTAMP, 10),
    ],
    "avaliacoes": [
        (1, 1, 1, 4, None, DEFAULT_TIMESTAMP),
        (2, 4, 2, 5, None, DEFAULT_TIMESTAMP),
    ],
}
