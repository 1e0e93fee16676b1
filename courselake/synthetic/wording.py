"""Generate synthetic names and placeholder text in Portuguese."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, lower, translate

from courselake.functions.draws import RowRandomGenerator

# Names combine fictional stems and suffixes to avoid matching real people.
GIVEN_NAME_STEMS = "Alv Belm Cant Dorv Elz Falb Gald Helv Isb Jond Lirv Malt Nerv Orl Palm Quel Rosm Selv Tald Velm".split()
GIVEN_NAME_SUFFIXES = "ana ira ino aldo ete ando ila oro ena iso".split()
FAMILY_NAME_STEMS = "Arv Brag Corv Dunh Estr Fontr Grav Louz Marv Nogr Pedr Quint Ribr Sobr Torv Valz".split()
FAMILY_NAME_SUFFIXES = "eda ares oso elos anha im edo eiro".split()
# The .example TLD is reserved, so these domains can never be registered.
EMAIL_DOMAINS = "carta.example mensagem.example turma.example".split()

SUBJECTS = """algoritmos arquitetura automação cálculo comunicação consultas design estatística fundamentos gestão
    indicadores interfaces liderança lógica modelagem negociação planilhas protótipos redes testes""".split()
VERBS = "Apresenta Aprofunda Compara Discute Ensina Exercita Explica Explora Resume Revisa".split()
ADVERBIAL_PHRASES = (
    "com exemplos",
    "com projetos reais",
    "desde o início",
    "em ritmo leve",
    "na prática",
    "passo a passo",
)


def random_person_name(rng: RowRandomGenerator) -> Column:
    given_name = concat(
        rng.choice("given stem", GIVEN_NAME_STEMS),
        rng.choice("given ending", GIVEN_NAME_SUFFIXES),
    )
    family_name = concat(
        rng.choice("family stem", FAMILY_NAME_STEMS),
        rng.choice("family ending", FAMILY_NAME_SUFFIXES),
    )
    return concat_ws(" ", given_name, family_name)


def email(rng: RowRandomGenerator, name: Column, row_id: Column) -> Column:
    """Build a lowercase email address. Names have no digits, so the id makes it unique without a cross-row check."""
    return concat(
        translate(lower(name), " ", "."),
        row_id,
        lit("@"),
        rng.choice("domain", EMAIL_DOMAINS),
    )


def random_heading_word(rng: RowRandomGenerator) -> Column:
    return rng.choice("heading", [subject.capitalize() for subject in SUBJECTS])


def random_sentence(rng: RowRandomGenerator) -> Column:
    parts = [
        rng.choice("verb", VERBS),
        rng.choice("subject", SUBJECTS),
        rng.choice("manner", ADVERBIAL_PHRASES),
    ]
    return concat(concat_ws(" ", *parts), lit("."))
