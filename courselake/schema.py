"""The platform's data model: schemas and constraints for nine stored tables and three raw inputs.

Reading, validating, loading and deleting are all driven by these declarations. Table names, column names and enum
values are Portuguese, as in the platform's database.
"""

from __future__ import annotations

from dataclasses import dataclass

ACTIVE, COMPLETED, CANCELLED = STATUSES = ("ativa", "concluida", "cancelada")
LEVELS = ("iniciante", "intermediario", "avancado")
LESSON_TYPES = ("video", "texto", "quiz")

EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
# The earliest valid birth date. The platform also uses it as a sentinel for unknown birth dates.
MIN_BIRTH_DATE = "1900-01-01"

MONEY_TYPE = "decimal(10,2)"
MONEY_TOTAL_TYPE = "decimal(20,2)"

RESTRICT, CASCADE = "restrict", "cascade"


@dataclass(frozen=True)
class Check:
    """A row-level check constraint, defined by a SQL predicate that passes when it is true or null.

    ``holds`` is the predicate template: ``{0}`` is the checked column, ``{name}`` is another column and ``{as_of}`` is
    the current date.
    """

    rule: str
    holds: str


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is a SQL expression in which ``{now}`` is a placeholder for the load time."""

    name: str
    type: str
    check: Check | None = None
    nullable: bool = False
    max_length: int | None = None
    ignore_case: bool = False
    default: str | None = None
    comment: str | None = None


@dataclass(frozen=True)
class ParentCheck:
    """A constraint between a row and its parent row: ``column <comparison> parent_column``. Both must be integers."""

    rule: str
    column: str
    comparison: str
    parent_column: str


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    on_delete: str
    check: ParentCheck | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. ``unique`` is a stored table's natural key, in addition to its primary key ``id``."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    comment: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def depth(self) -> int:
        """The length of the longest foreign key path from this table to a root table."""
        return max(
            (STORED_TABLES[fk.parent].depth + 1 for fk in self.foreign_keys), default=0
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _at_least(min_value: int) -> Check:
    return Check("range", f"{{0}} >= {min_value}")


def _one_of(values: tuple[str, ...]) -> Check:
    return Check("enum", f"{{0}} IN ({', '.join(map(repr, values))})")


_NOT_BLANK = Check("blank", "trim({0}) <> ''")
_VALID_EMAIL = Check("email", r"{0} RLIKE r'\A{email_pattern}\z'")
_VALID_BIRTH_DATE = Check(
    "birth_date", f"{{0}} BETWEEN DATE '{MIN_BIRTH_DATE}' AND {{as_of}}"
)
_NOT_BEFORE_ENROLLMENT = Check("date_order", "{0} >= {data_matricula}")
_SET_WHEN_COMPLETED = Check("completion_flag", "{concluida} = ({0} IS NOT NULL)")

_ID_FIELD = Field("id", "bigint")

CATEGORIAS = Table(
    "categorias",
    (
        _ID_FIELD,
        Field("nome", "string", _NOT_BLANK, max_length=80),
        Field("descricao", "string", nullable=True),
    ),
    unique=("nome",),
)

INSTRUTORES = Table(
    "instrutores",
    (
        _ID_FIELD,
        Field("nome", "string", _NOT_BLANK, max_length=100),
        Field("email", "string", _VALID_EMAIL, ignore_case=True),
        Field("especialidade", "string", _NOT_BLANK, max_length=100),
        Field("biografia", "string", nullable=True),
    ),
    unique=("email",),
)

CURSOS = Table(
    "cursos",
    (
        _ID_FIELD,
        Field("titulo", "string", _NOT_BLANK, max_length=150),
        Field("descricao", "string", nullable=True),
        Field("categoria_id", "bigint"),
        Field("instrutor_id", "bigint"),
        Field("preco", MONEY_TYPE, _at_least(0)),
        Field("carga_horaria", "int", _at_least(1)),
        Field("nivel", "string", _one_of(LEVELS)),
        Field("data_criacao", "timestamp", default="{now}"),
    ),
    foreign_keys=(
        ForeignKey("categoria_id", "categorias", RESTRICT),
        ForeignKey("instrutor_id", "instrutores", RESTRICT),
    ),
    comment="Courses on offer, each in one category and taught by one instructor",
)

MODULOS = Table(
    "modulos",
    (
        _ID_FIELD,
        Field("curso_id", "bigint"),
        Field("titulo", "string", _NOT_BLANK, max_length=150),
        Field("ordem", "smallint", _at_least(1)),
        Field("descricao", "string", nullable=True),
    ),
    unique=("curso_id", "ordem"),
    foreign_keys=(ForeignKey("curso_id", "cursos", CASCADE),),
    comment="The ordered modules of each course",
)

AULAS = Table(
    "aulas",
    (
        _ID_FIELD,
        Field("modulo_id", "bigint"),
        Field("titulo", "string", _NOT_BLANK, max_length=150),
        Field("ordem", "smallint", _at_least(1)),
        Field("duracao_minutos", "smallint", _at_least(1)),
        Field("tipo", "string", _one_of(LESSON_TYPES)),
    ),
    unique=("modulo_id", "ordem"),
    foreign_keys=(ForeignKey("modulo_id", "modulos", CASCADE),),
    comment="The ordered lessons of each module",
)

ALUNOS = Table(
    "alunos",
    (
        _ID_FIELD,
        Field("nome", "string", _NOT_BLANK, max_length=100),
        Field(
            "email",
            "string",
            _VALID_EMAIL,
            ignore_case=True,
            comment="Well formed, and unique in any letter case",
        ),
        Field("data_nascimento", "date", _VALID_BIRTH_DATE),
        Field("data_cadastro", "timestamp", default="{now}"),
    ),
    unique=("email",),
    comment="Student accounts",
)

MATRICULAS = Table(
    "matriculas",
    (
        _ID_FIELD,
        Field("aluno_id", "bigint"),
        Field("curso_id", "bigint"),
        Field("data_matricula", "date"),
        Field("data_conclusao", "date", _NOT_BEFORE_ENROLLMENT, nullable=True),
        Field("status", "string", _one_of(STATUSES)),
        Field("valor_pago", MONEY_TYPE, _at_least(0)),
    ),
    unique=("aluno_id", "curso_id"),
    foreign_keys=(
        ForeignKey("aluno_id", "alunos", RESTRICT),
        ForeignKey("curso_id", "cursos", RESTRICT),
    ),
    comment="One row per student and course, with the state of the enrollment and the amount paid",
)

PROGRESSO_AULAS = Table(
    "progresso_aulas",
    (
        _ID_FIELD,
        Field("matricula_id", "bigint"),
        Field("aula_id", "bigint"),
        Field("concluida", "boolean", default="false"),
        Field("data_conclusao", "timestamp", _SET_WHEN_COMPLETED, nullable=True),
        Field("tempo_assistido_minutos", "int", _at_least(0), default="0"),
    ),
    unique=("matricula_id", "aula_id"),
    foreign_keys=(
        ForeignKey("matricula_id", "matriculas", CASCADE),
        ForeignKey(
            "aula_id",
            "aulas",
            CASCADE,
            ParentCheck(
                "watch_time", "tempo_assistido_minutos", "<=", "duracao_minutos"
            ),
        ),
    ),
    comment="How far each enrollment got in each lesson",
)

AVALIACOES = Table(
    "avaliacoes",
    (
        _ID_FIELD,
        Field("matricula_id", "bigint"),
        Field("curso_id", "bigint"),
        Field("nota", "smallint", Check("range", "{0} BETWEEN 1 AND 5")),
        Field("comentario", "string", nullable=True),
        Field("data_avaliacao", "timestamp", default="{now}"),
    ),
    unique=("matricula_id",),
    foreign_keys=(
        ForeignKey(
            "matricula_id",
            "matriculas",
            CASCADE,
            ParentCheck("review_course", "curso_id", "=", "curso_id"),
        ),
        ForeignKey("curso_id", "cursos", RESTRICT),
    ),
    comment="At most one review per enrollment, for the course of that enrollment",
)

# Unvalidated CSV lines containing new rows for the stored tables, grouped into batches by lote_id.
LINHAS_CSV = Table(
    "linhas_csv",
    (
        Field("linha_id", "bigint"),
        Field("lote_id", "bigint"),
        Field("tabela", "string"),
        Field("texto", "string", nullable=True),
        Field("recebido_em", "timestamp"),
    ),
)

# Enrollment CDC events since the export. Delivery is at-least-once and unordered; mudanca_id increases in commit order.
MATRICULAS_MUDANCAS = Table(
    "matriculas_mudancas",
    (
        Field("mudanca_id", "bigint"),
        Field("operacao", "string"),
        Field("matricula_id", "bigint"),
        *(
            Field(field.name, field.type, nullable=True)
            for field in MATRICULAS.fields[1:]
        ),
        Field("ocorrido_em", "timestamp"),
        Field("recebido_em", "timestamp"),
    ),
)

# Unvalidated progress submissions from the lesson player. Delivery is at-least-once and unordered.
PROGRESSO_ENVIOS = Table(
    "progresso_envios",
    (
        Field("envio_id", "bigint"),
        *(
            Field(field.name, field.type, nullable=True)
            for field in PROGRESSO_AULAS.fields[1:]
        ),
        Field("ocorrido_em", "timestamp", nullable=True),
        Field("recebido_em", "timestamp"),
    ),
)

# Stored tables keyed by name, in topological order (parents first).
STORED_TABLES = {
    table.name: table
    for table in (
        CATEGORIAS,
        INSTRUTORES,
        CURSOS,
        MODULOS,
        AULAS,
        ALUNOS,
        MATRICULAS,
        PROGRESSO_AULAS,
        AVALIACOES,
    )
}
TABLES = STORED_TABLES | {
    table.name: table for table in (LINHAS_CSV, MATRICULAS_MUDANCAS, PROGRESSO_ENVIOS)
}


def get_child_tables(parent: str, on_delete: str) -> list[tuple[Table, ForeignKey]]:
    """Return the (table, foreign key) pairs that reference ``parent`` with the given ``on_delete`` action."""
    return [
        (table, fk)
        for table in STORED_TABLES.values()
        for fk in table.foreign_keys
        if fk.parent == parent and fk.on_delete == on_delete
    ]


def group_tables_by_dependency_level() -> list[list[Table]]:
    """Group the stored tables by dependency level, so that all parents of a table are in earlier groups."""
    depths = sorted({table.depth for table in STORED_TABLES.values()})
    return [
        [table for table in STORED_TABLES.values() if table.depth == depth]
        for depth in depths
    ]
