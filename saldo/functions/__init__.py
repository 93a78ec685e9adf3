"""Column expressions shared by the operators; all run inside Spark's codegen."""

from saldo.functions.codes import normalize_currency_code
from saldo.functions.dates import parse_date, report_period
from saldo.functions.money import MONEY, RATE, to_money, to_rate, to_roubles
from saldo.functions.sides import ASSET, LIABILITY, DOMESTIC_CODES, is_domestic, signed

__all__ = [
    "normalize_currency_code",
    "parse_date",
    "report_period",
    "MONEY",
    "RATE",
    "to_money",
    "to_rate",
    "to_roubles",
    "ASSET",
    "LIABILITY",
    "DOMESTIC_CODES",
    "is_domestic",
    "signed",
]
