"""Questionnaire metadata for the stunting study: modules, keys, codes, labels and cut-offs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

HOUSEHOLD, WOMAN, CHILD = "hogar", "mujer", "nino"
LEVEL_KEYS = {HOUSEHOLD: ("hhid",), WOMAN: ("caseid",), CHILD: ("caseid", "ninio_idx")}

# A row's position in the source file. "First" always means the lowest value in this column.
ROW_ORDER = "src_row"

# The module-specific names of the child index column, and the full set of join keys.
CHILD_INDEXES = ("hwidx", "midx", "hidx", "bidx")
KEY_COLUMNS = ("caseid", "hhid", *CHILD_INDEXES)

# Year and address fields that are repeated across modules and already encoded in the keys.
SHARED_COLUMNS = ("id1", "qhcluster", "qhnumber", "qhhome", "qsnumero")


@dataclass(frozen=True)
class Module:
    """A questionnaire file, with its level (grain) and its column prefix in wide tables."""

    name: str
    level: str
    prefix: str
    index: str | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        """The key columns after the child index is renamed to its standard name."""
        return LEVEL_KEYS[self.level]

    @property
    def delivered_keys(self) -> tuple[str, ...]:
        """The key columns as named in the source file."""
        return ("caseid", self.index) if self.index else self.keys

    @property
    def links(self) -> tuple[str, ...]:
        """The join keys to the module's own level or to its parent level."""
        return (*self.keys, "hhid") if self == BRIDGE else self.keys


RECH0 = Module("rech0", HOUSEHOLD, "h0")
RECH23 = Module("rech23", HOUSEHOLD, "rech23")
RECH5 = Module("rech5", HOUSEHOLD, "rech5")
REC0111 = Module("rec0111", WOMAN, "m01")
REC42 = Module("rec42", WOMAN, "rec42")
REC41 = Module("rec41", CHILD, "rec41", "midx")
REC43 = Module("rec43", CHILD, "rec43", "hidx")
REC44 = Module("rec44", CHILD, "c44", "hwidx")

MODULES = (RECH0, RECH23, RECH5, REC0111, REC42, REC41, REC43, REC44)
# These define which households, women and children exist; other modules only add columns.
BASE_MODULES = (RECH0, REC0111, REC44)
# The only module that maps women to households.
BRIDGE = REC0111
# These hold the outcome and the model inputs.
STUDY_MODULES = (RECH0, RECH23, REC0111, REC42, REC41, REC44)

# The social programmes whose beneficiaries are listed in rosters.
ROSTERS = (
    "PS_BECA18",
    "PS_COMEDOR",
    "PS_PENSION65",
    "PS_QALIWARMA",
    "PS_TRABAJA",
    "PS_VL",
    "PS_WAWAWASI",
)
ROSTER_FLAGS = {roster: f"programa_{roster.lower()}" for roster in ROSTERS}
FLAG_TOTAL = "programas_sociales_total"

# Sentinel values for "not measured", "doesn't know" or "flagged".
MISSING_CODES = (
    96,
    97,
    98,
    99,
    996,
    997,
    998,
    999,
    9996,
    9997,
    9998,
    9999,
    99.96,
    99.97,
    99.98,
    99.99,
)
# A more lenient list, used to test sensitivity to the choice of codes.
SHORT_MISSING_CODES = tuple(
    code for code in MISSING_CODES if code not in (997, 999, 9997, 99.97)
)

# Labels for the questionnaire's answer codes.
ZONES = {1: "Urbano", 2: "Rural"}
WATER_SOURCES = {
    11: "Agua por red pública (dentro)",
    12: "Agua por red pública (fuera)",
    13: "Agua por red pública (pilón)",
    21: "Pozo (dentro de viv.)",
    22: "Pozo (público)",
    41: "Manantial (puquio)",
    43: "Río/Acequia/Laguna",
    51: "Agua de lluvia",
    61: "Camión cisterna",
    71: "Agua embotellada",
    96: "Otro",
}
SANITATION = {
    11: "Red pública (dentro)",
    12: "Red pública (fuera)",
    21: "Letrina mejorada (ventilada)",
    22: "Pozo séptico",
    23: "Letrina (pozo ciego)",
    24: "Letrina (flotante)",
    31: "Río/Acequia",
    32: "Sin servicio (campo)",
    96: "Otro",
}
WEALTH = {1: "Más Pobre", 2: "Pobre", 3: "Medio", 4: "Rico", 5: "Más Rico"}
EDUCATION = {0: "Sin Educación", 1: "Primaria", 2: "Secundaria", 3: "Superior"}
SEXES = {1: "Hombre", 2: "Mujer"}

# Peru's departments, keyed by the first two digits of a district code.
DEPARTMENTS = {
    "01": "Amazonas",
    "02": "Áncash",
    "03": "Apurímac",
    "04": "Arequipa",
    "05": "Ayacucho",
    "06": "Cajamarca",
    "07": "Callao",
    "08": "Cusco",
    "09": "Huancavelica",
    "10": "Huánuco",
    "11": "Ica",
    "12": "Junín",
    "13": "La Libertad",
    "14": "Lambayeque",
    "15": "Lima",
    "16": "Loreto",
    "17": "Madre de Dios",
    "18": "Moquegua",
    "19": "Pasco",
    "20": "Piura",
    "21": "Puno",
    "22": "San Martín",
    "23": "Tacna",
    "24": "Tumbes",
    "25": "Ucayali",
}


@dataclass(frozen=True)
class Variable:
    """A column decoded from a source column by scaling for implied decimals or looking up a label."""

    name: str
    module: Module
    source: str
    divisor: int = 1
    labels: Mapping[int, str] | None = None

    @property
    def prefixed_source(self) -> str:
        """The source column's name in wide tables."""
        return f"{self.module.prefix}_{self.source}"


VARIABLES = (
    Variable("haz_score", REC44, "hw70", divisor=100),
    Variable("edad_meses", REC44, "hw1"),
    Variable("sexo_nino", REC41, "b4", labels=SEXES),
    Variable("peso_nacer_kg", REC41, "m19", divisor=1000),
    Variable("edad_madre", REC0111, "v012"),
    Variable("talla_madre_cm", REC42, "v438", divisor=10),
    Variable("peso_madre_kg", REC42, "v437", divisor=10),
    Variable("educacion_madre", REC0111, "v106", labels=EDUCATION),
    Variable("zona", RECH0, "hv025", labels=ZONES),
    Variable("agua", RECH23, "hv201", labels=WATER_SOURCES),
    Variable("saneamiento", RECH23, "hv205", labels=SANITATION),
    Variable("riqueza", RECH23, "hv270", labels=WEALTH),
)

# Ordinal variables kept as numeric codes for correlation analysis.
ORDINAL_CODES = (
    Variable("v106", REC0111, "v106"),
    Variable("hv270", RECH23, "hv270"),
    Variable("hv025", RECH0, "hv025"),
)

# A child is stunted when the height-for-age z-score is strictly below the cut-off.
STUNTING_CUTOFF = -2.0
TARGET = "desnutricion_cronica"

CHILD_ID = ("caseid", "llave_ninio")
NUMERIC_INPUTS = ("edad_meses", "peso_nacer_kg", "talla_madre_cm")
CATEGORICAL_INPUTS = ("zona", "agua", "saneamiento", "riqueza", "educacion_madre")
MODEL_INPUTS = (*NUMERIC_INPUTS, *CATEGORICAL_INPUTS)
STUDY_COLUMNS = ("haz_score", *MODEL_INPUTS)
STUDY_VARIABLES = tuple(
    variable for variable in VARIABLES if variable.name in STUDY_COLUMNS
)
ANALYTIC_COLUMNS = ("caseid", "hhid", "llave_ninio", *STUDY_COLUMNS, TARGET)

SEED = 42
