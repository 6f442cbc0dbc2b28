"""Business parameters of the standard daily jobs.

The planners' rules are arguments of every operator; these are the values the standard
jobs run with.
"""

from __future__ import annotations

import datetime as dt

# SKU clean-up rules: marketplace prefix, relaunch suffix and stray marks.
SKU_PREFIXES = ("FBA-",)
SKU_SUFFIXES = ("-NEW",)
SKU_TOKENS = ("#",)

# Site aliases, in priority order: (substring of a label, site code).
SITE_ALIASES = (
    ("United States", "US"),
    ("USA", "US"),
    ("US", "US"),
    ("Canada", "CA"),
    ("Mexico", "MX"),
    ("United Kingdom", "UK"),
    ("UK", "UK"),
    ("Germany", "DE"),
    ("DE", "DE"),
    ("France", "FR"),
    ("Italy", "IT"),
    ("Spain", "ES"),
    ("Japan", "JP"),
    ("JP", "JP"),
    ("Australia", "AU"),
)

# Marketplace countries that sales are recorded under.
SALES_COUNTRIES = ("US", "UK", "DE", "FR", "IT", "ES", "JP", "CA", "MX", "AU")

SUBTOTAL_MARKER = "汇总"  # warehouse label of subtotal rows
OWN_SHOP_LABEL = "官网"  # the own web shop, which the US site is recoded to

STOCK_SNAPSHOT = dt.date(2021, 5, 17)
HORIZON_START = dt.date(2021, 5, 1)
HORIZON_MONTHS = 6
MANUAL_MONTHS = 8
SYSTEM_FIRST_MONTH_COL = 3
MANUAL_FIRST_MONTH_COL = 2
ORDER_PERIOD = dt.date(2021, 9, 1)
SALES_AS_OF = dt.date(2021, 6, 30)
SALES_COUNTRY = "US"
SETTLE_LAG_DAYS = 2
RECORDS_TODAY = dt.date(2021, 6, 1)
TRAIN_FRACTION = 0.7
BACKTEST_YEAR = 2021
TRAINING_CATEGORY = "string lights"
WATCHLIST = ("FBA-HX9000001", " ZZ-NONE#")
TOP_K_ZERO_PRICE = 50

# Message subscriptions: (subscriber, topic).
SUBSCRIPTIONS = (
    ("stock_loader", "data_update"),
    ("stock_loader", "instantiate"),
    ("audit_log", "instantiate"),
    ("audit_log", "sql_update"),
    ("audit_log", "data_update"),
    ("query_cache", "sql_update"),
)
DEFAULT_TOPIC = "sql_update"
DEFAULT_QUEUE = "main"
PO_INITIAL_STATE = "draft"
# States that one event takes an order through where no rule is declared: (trigger, source, states).
PO_PASSES = (
    ("ship", "approved", ("ordered", "shipped")),
    ("close", "shipped", ("received", "closed")),
)

# Declared ranges of the sales-model features, bounds inclusive.
FEATURE_RANGES = (
    ("cat_1", 0, 1),
    ("cat_2", 0, 1),
    ("dog", 0.5, 11.5),
    ("bird", -1.27, 17.33),
)
FEATURE_CATEGORIES = ("1", "2")
