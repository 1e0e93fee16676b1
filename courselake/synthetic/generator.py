"""Generate synthetic tables from their parent tables. All ranges are inclusive and sampled uniformly."""

from __future__ import annotations

import random
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    date_add,
    date_sub,
    element_at,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from courselake import defaults
from courselake.functions.dates import utc_midnight
from courselake.functions.draws import RowRandomGenerator
from courselake.functions.exact import apply_discount, from_hundredths, integer_divide
from courselake.operators.frames import (
    with_column_evaluated_once,
    empty_frame,
    select_with_join_key,
)
from courselake.operators.joins import HotKeys, skew_aware_join
from courselake.operators.numbering import get_max_id, number_by_hash
from courselake.plans.curriculum import (
    compute_course_lengths,
    get_course_lessons,
    curriculum_window,
    with_lesson_position,
)
from courselake.schema import (
    ACTIVE,
    CANCELLED,
    COMPLETED,
    CURSOS,
    LESSON_TYPES,
    LEVELS,
    MATRICULAS,
)
from courselake.sources.scratch import materialize
from courselake.synthetic import wording
from courselake.synthetic.sampling import (
    IdPool,
    sample_distinct_positions,
    with_distinct_pair,
)

CATEGORY_NAMES = (
    "Análise",
    "Design",
    "Engenharia",
    "Gestão",
    "Infraestrutura",
    "Marketing",
    "Produto",
    "Software",
)
MIN_CATEGORIES = 5
SPECIALTIES = (
    "Acessibilidade",
    "Aprendizado de máquina",
    "Bancos de dados",
    "Desenvolvimento web",
    "Engenharia de dados",
    "Métodos ágeis",
    "Pesquisa com usuários",
    "Redes",
    "Sistemas distribuídos",
    "Testes de software",
)

PRICE_CENTS = (49_90, 499_90)
COURSE_HOURS = (8, 48)
COURSE_AGE_DAYS = (0, 365)
MODULES_PER_COURSE = (3, 5)
LESSONS_PER_MODULE = (3, 6)
LESSON_MINUTES = (5, 45)
STUDENT_AGE_DAYS = (18 * 365, 45 * 365)
ACCOUNT_AGE_DAYS = (0, 730)
ENROLLMENT_AGE_DAYS = (0, 240)
STATUS_PERCENTAGES = {COMPLETED: 45, ACTIVE: 35, CANCELLED: 20}
DAYS_TO_COMPLETE_COURSE = (7, 120)
DISCOUNT_PERCENT = (0, 20)
LESSONS_STARTED = (3, 10)
DAYS_TO_COMPLETE_LESSON = (1, 90)
RATING = (1, 5)
DAYS_TO_REVIEW = (0, 60)

ROWS_PER_TASK = 2_000_000
LESSONS_PER_PAGE = 32


@dataclass(frozen=True)
class DataGenerator:
    """Generates synthetic tables lazily. Methods that take ``after`` generate ids greater than that value."""

    spark: SparkSession
    seed: int = defaults.SEED
    as_of: date = defaults.AS_OF

    def categories(self, n: int) -> DataFrame:
        """Sample ``n`` of the eight predefined categories, with a minimum of five."""
        names = random.Random(self.seed).sample(
            CATEGORY_NAMES, min(max(n, MIN_CATEGORIES), len(CATEGORY_NAMES))
        )
        name = element_at(lit(names), col("id").cast("int"))
        description = wording.random_sentence(
            RowRandomGenerator(self.seed, "categorias", "id")
        )
        return self._ids(len(names), 0).select(
            "id", name.alias("nome"), description.alias("descricao")
        )

    def instructors(self, n: int, after: int = 0) -> DataFrame:
        rng = RowRandomGenerator(self.seed, "instrutores", "id")
        extra_columns = {
            "especialidade": rng.choice("speciality", SPECIALTIES),
            "biografia": wording.random_sentence(rng),
        }
        return self._people(rng, n, after).withColumns(extra_columns)

    def students(self, n: int, after: int = 0) -> DataFrame:
        rng = RowRandomGenerator(self.seed, "alunos", "id")
        extra_columns = {
            "data_nascimento": self._days_ago(rng, "birth", STUDENT_AGE_DAYS),
            "data_cadastro": utc_midnight(
                self._days_ago(rng, "sign-up", ACCOUNT_AGE_DAYS)
            ),
        }
        return self._people(rng, n, after).withColumns(extra_columns)

    def courses(
        self, categorias: DataFrame, instrutores: DataFrame, n: int, after: int = 0
    ) -> DataFrame:
        """Generate ``n`` courses with random categories and instructors, or none if either table is empty."""
        category_pool = IdPool(categorias)
        instructor_pool = IdPool(instrutores)
        if not (category_pool.size and instructor_pool.size):
            return empty_frame(self.spark, CURSOS.ddl)
        rng = RowRandomGenerator(self.seed, "cursos", "id")
        df = self._ids(n, after)
        for pool, key in (
            (category_pool, "categoria_id"),
            (instructor_pool, "instrutor_id"),
        ):
            df = pool.with_id(
                df.withColumn("slot", rng.below(key, pool.size)), "slot", key
            )
        prefix = rng.choice("prefix", ["Curso", "Formação", "Trilha"])
        return df.select(
            "id",
            concat_ws(" ", prefix, wording.random_heading_word(rng), "id").alias(
                "titulo"
            ),
            wording.random_sentence(rng).alias("descricao"),
            "categoria_id",
            "instrutor_id",
            from_hundredths(rng.between("price", *PRICE_CENTS)).alias("preco"),
            rng.between("hours", *COURSE_HOURS).alias("carga_horaria"),
            rng.choice("level", LEVELS).alias("nivel"),
            utc_midnight(self._days_ago(rng, "created", COURSE_AGE_DAYS)).alias(
                "data_criacao"
            ),
        )

    def modules(
        self,
        cursos: DataFrame,
        per_course: tuple[int, int] = MODULES_PER_COURSE,
        after: int = 0,
    ) -> DataFrame:
        """Generate modules for every course. Reserving an id range per course leaves gaps but avoids row numbering."""
        courses = IdPool(cursos).with_slot(
            select_with_join_key(cursos, "curso_id"), "curso_id", "slot"
        )
        rng = RowRandomGenerator(self.seed, "modulos", "curso_id", "ordem")
        return self._children(courses, "curso_id", per_course, after).select(
            "id",
            "curso_id",
            concat_ws(
                " ", lit("Módulo"), "ordem", lit("—"), wording.random_heading_word(rng)
            ).alias("titulo"),
            "ordem",
            wording.random_sentence(rng).alias("descricao"),
        )

    def lessons(
        self,
        modulos: DataFrame,
        per_module: tuple[int, int] = LESSONS_PER_MODULE,
        after: int = 0,
        modules_after: int = 0,
    ) -> DataFrame:
        """Generate lessons for the output of ``modules``, whose ids must be greater than ``modules_after``.

        In addition to the table's columns, the result includes the parent module as the struct column ``modulo``.
        """
        slot = (col("id") - modules_after - 1).alias("slot")
        modules = select_with_join_key(
            modulos, "modulo_id", slot, struct(*modulos.columns).alias("modulo")
        )
        rng = RowRandomGenerator(self.seed, "aulas", "modulo_id", "ordem")
        lesson_number = concat_ws(".", "modulo.ordem", "ordem")
        return self._children(modules, "modulo_id", per_module, after).select(
            "id",
            "modulo_id",
            concat_ws(
                " ",
                lit("Aula"),
                lesson_number,
                lit("—"),
                wording.random_heading_word(rng),
            ).alias("titulo"),
            "ordem",
            rng.between("minutes", *LESSON_MINUTES)
            .cast("smallint")
            .alias("duracao_minutos"),
            rng.choice("kind", LESSON_TYPES).alias("tipo"),
            "modulo",
        )

    def enrollments(
        self, alunos: DataFrame, cursos: DataFrame, n: int, after: int = 0
    ) -> DataFrame:
        """Generate ``n`` enrollments with distinct (student, course) pairs, capped at the number of possible pairs."""
        student_pool = IdPool(alunos)
        course_pool = IdPool(cursos)
        if not (student_pool.size and course_pool.size):
            return empty_frame(self.spark, MATRICULAS.ddl)
        df = self._ids(min(n, student_pool.size * course_pool.size), after)
        df = with_distinct_pair(
            df,
            col("id") - after - 1,
            self.seed,
            student=student_pool.size,
            course=course_pool.size,
        )
        df = course_pool.with_id(df, "course", "curso_id")
        df = student_pool.with_id(
            skew_aware_join(
                df, select_with_join_key(cursos, "curso_id", "preco"), "curso_id"
            ),
            "student",
            "aluno_id",
        )

        rng = RowRandomGenerator(self.seed, "matriculas", "id")
        start_date = self._days_ago(rng, "start", ENROLLMENT_AGE_DAYS)
        status = rng.weighted_choice("status", STATUS_PERCENTAGES)
        end_date = date_add(
            "data_matricula", rng.between("length", *DAYS_TO_COMPLETE_COURSE)
        )
        return (
            df.withColumns({"data_matricula": start_date, "status": status})
            .withColumn("data_conclusao", when(col("status") == COMPLETED, end_date))
            .withColumn(
                "valor_pago",
                apply_discount(
                    col("preco"), rng.between("discount", *DISCOUNT_PERCENT)
                ),
            )
            .select(MATRICULAS.columns)
        )

    def progress(
        self, matriculas: DataFrame, modulos: DataFrame, aulas: DataFrame
    ) -> DataFrame:
        """Generate progress for a sample of each enrollment's lessons, or all of them if the course has under three.

        Lessons are sampled by position, and each enrollment is joined only to the pages of its course that contain
        a sampled position. Progress rows are exploded after that join, so they are never shuffled. Instead of an
        id, each row has ``pick``, its zero-based index within the enrollment.
        """
        lessons = materialize(get_course_lessons(modulos, aulas))
        numbered_lessons = with_lesson_position(lessons, curriculum_window(lessons))
        enrollments = select_with_join_key(
            matriculas, "matricula_id", "curso_id", "data_matricula", "status"
        )
        hot_keys = HotKeys(enrollments, "curso_id")

        rng = RowRandomGenerator(self.seed, "progresso_aulas", "matricula_id")
        n_lessons = col("n_lessons")
        sample_size = rng.between(
            "lessons", *(least(n_lessons, lit(limit)) for limit in LESSONS_STARTED)
        )
        with_lengths = skew_aware_join(
            enrollments, compute_course_lengths(lessons), "curso_id", hot=hot_keys
        )
        with_positions = with_column_evaluated_once(
            with_lengths,
            "positions",
            sample_distinct_positions(rng, sample_size, n_lessons),
        )
        enrollment_pages = with_positions.withColumn(
            "page", explode(array_distinct(transform("positions", _page_index)))
        )
        lesson_list = collect_list(
            struct("position", "aula_id", "duracao_minutos")
        ).alias("lessons")
        lesson_pages = numbered_lessons.groupBy(
            "curso_id", _page_index(col("position")).alias("page")
        ).agg(lesson_list)
        sampled_lessons = (
            skew_aware_join(
                enrollment_pages, lesson_pages, ["curso_id", "page"], hot=hot_keys
            )
            .select(*enrollments.columns, "positions", inline("lessons"))
            .withColumn("pick", expr("int(array_position(positions, position)) - 1"))
            .where("pick >= 0")
        )

        rng = rng.split("aula_id")
        duration = col("duracao_minutos")
        completion_date = date_add(
            "data_matricula", rng.between("days", *DAYS_TO_COMPLETE_LESSON)
        )
        return (
            sampled_lessons.withColumn(
                "tempo_assistido_minutos", rng.between("watched", 0, duration)
            )
            .withColumn(
                "concluida",
                (col("tempo_assistido_minutos") == duration)
                & (col("status") != CANCELLED),
            )
            .withColumn(
                "data_conclusao", when(col("concluida"), utc_midnight(completion_date))
            )
            .select(
                "matricula_id",
                "aula_id",
                "concluida",
                "data_conclusao",
                "tempo_assistido_minutos",
                "pick",
            )
        )

    def reviews(self, matriculas: DataFrame, avaliacoes: DataFrame) -> DataFrame:
        """Generate a review for each completed enrollment without one in ``avaliacoes``, continuing from its max id."""
        completed = select_with_join_key(
            matriculas.where(col("status") == COMPLETED),
            "matricula_id",
            "curso_id",
            "data_conclusao",
        )
        unreviewed = completed.join(
            avaliacoes.select("matricula_id"), "matricula_id", "left_anti"
        )
        rng = RowRandomGenerator(self.seed, "avaliacoes", "matricula_id")
        review_date = date_add(
            coalesce("data_conclusao", lit(self.as_of)),
            rng.between("delay", *DAYS_TO_REVIEW),
        )
        return number_by_hash(
            unreviewed, "id", ["matricula_id"], get_max_id(avaliacoes)
        ).select(
            "id",
            "matricula_id",
            "curso_id",
            rng.between("rating", *RATING).cast("smallint").alias("nota"),
            wording.random_sentence(rng).alias("comentario"),
            utc_midnight(review_date).alias("data_avaliacao"),
        )

    def _ids(self, n: int, after: int) -> DataFrame:
        if n < 0:
            raise ValueError(f"Cannot make {n} rows.")
        n_partitions = max(
            n // ROWS_PER_TASK,
            min(self.spark.sparkContext.defaultParallelism, n // 20_000),
            1,
        )
        return self.spark.range(after + 1, after + n + 1, numPartitions=n_partitions)

    def _people(self, rng: RowRandomGenerator, n: int, after: int) -> DataFrame:
        people = self._ids(n, after).withColumn("nome", wording.random_person_name(rng))
        return people.withColumn("email", wording.email(rng, col("nome"), col("id")))

    def _days_ago(
        self, rng: RowRandomGenerator, tag: str, days: tuple[int, int]
    ) -> Column:
        return date_sub(lit(self.as_of), rng.between(tag, *days))

    def _children(
        self, parents: DataFrame, key: str, per_parent: tuple[int, int], after: int
    ) -> DataFrame:
        """Explode each parent into a random number of rows, adding ``ordem`` and an ``id`` in its ``slot``'s range."""
        min_count, max_count = per_parent
        if not 0 <= min_count <= max_count:
            raise ValueError(f"{per_parent} is not a range of counts.")
        count = RowRandomGenerator(self.seed, key, key).between(
            "children", min_count, max_count
        )
        children = parents.withColumn(
            "ordem", explode(when(count > 0, sequence(lit(1), count)))
        )
        position = col("ordem")
        return children.withColumns(
            {
                "id": col("slot") * max_count + position + after,
                "ordem": position.cast("smallint"),
            }
        )


def _page_index(position: Column) -> Column:
    return integer_divide(position, LESSONS_PER_PAGE)
