"""Column expressions shared by the operators."""

from tillstream.functions.money import MONEY_SCALE, line_amount, money, to_revenue
from tillstream.functions.ordering import ARCHIVE_ORDER, LINE_ORDER, TOPIC_ORDER

__all__ = ["MONEY_SCALE", "line_amount", "money", "to_revenue",
           "ARCHIVE_ORDER", "LINE_ORDER", "TOPIC_ORDER"]
