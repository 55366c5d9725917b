"""Classification rules as Column expressions.

Each rule is an ordered list of conditions where the first match wins; a NULL
input fails every condition and falls to the default. Lookup lists are
arguments that default to the warehouse's published values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# US state codes by census region (exact, case-sensitive two-letter codes).
# TX is absent from the list on purpose: the published mapping leaves it out.
STATE_REGIONS: dict[str, list[str]] = {
    "Northeast": ["ME", "NH", "VT", "MA", "RI", "CT", "NY", "NJ", "PA"],
    "Midwest": ["OH", "IN", "IL", "MI", "WI", "MN", "IA", "MO", "ND", "SD", "NE", "KS"],
    "South": ["DE", "MD", "DC", "VA", "WV", "NC", "SC", "GA", "FL", "KY", "TN", "AL",
              "MS", "AR", "LA", "OK"],
    "West": ["MT", "ID", "WY", "CO", "NM", "AZ", "UT", "NV", "WA", "OR", "CA", "AK", "HI"],
}

# Category names by spending group.
CATEGORY_GROUPS: dict[str, list[str]] = {
    "essential": ["groceries", "utilities", "rent"],
    "discretionary": ["entertainment", "travel", "shopping"],
    "income": ["salary", "investment"],
    "lifestyle": ["transport", "health"],
}

# Owning business unit of each category group.
GROUP_UNITS: dict[str, str] = {
    "essential": "operations",
    "discretionary": "marketing",
    "income": "finance",
    "lifestyle": "hr",
}

INCOME_CATEGORIES = ["salary", "investment"]

# Currency codes by type and by region.
CURRENCY_TYPES: dict[str, list[str]] = {
    "major": ["USD", "EUR", "GBP", "JPY", "CHF", "CAD", "AUD"],
    "emerging": ["CNY", "INR", "BRL", "MXN"],
}
CURRENCY_REGIONS: dict[str, list[str]] = {
    "North America": ["USD", "MXN"],
    "Europe": ["EUR", "GBP"],
    "Asia": ["JPY", "CNY", "INR"],
    "South America": ["BRL"],
}

# Fixed units of each currency per US dollar; any other code uses 1.00.
EXCHANGE_RATES: dict[str, str] = {
    "USD": "1.00", "EUR": "0.85", "GBP": "0.73", "JPY": "110.00",
    "CNY": "6.45", "INR": "74.50", "BRL": "5.20", "MXN": "20.00",
}

# Merchant name keywords by business type, tried in this order.
MERCHANT_KEYWORDS: list[tuple[str, list[str]]] = [
    ("financial", ["bank", "credit"]),
    ("retail", ["store", "market"]),
    ("food_service", ["restaurant", "cafe"]),
    ("automotive", ["gas", "fuel"]),
    ("hospitality", ["hotel", "travel"]),
    ("healthcare", ["medical", "health"]),
]

LOW_RISK_TYPES = ["financial", "healthcare"]
LOW_RISK_RETAIL_CATEGORIES = ["groceries", "utilities"]

# Ordered rating levels, highest first.
RISK_LEVELS = ["high", "medium", "low"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(c: Column | str, table: dict[str, list[str]], default: str) -> Column:
    c = _col(c)
    expr = None
    for label, members in table.items():
        cond = c.isin(members)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def transaction_tier(amount: Column | str) -> Column:
    """> 1000 high_value, > 100 medium_value, else (negatives, NULL) low_value."""
    a = _col(amount)
    return (F.when(a > 1000, "high_value")
            .when(a > 100, "medium_value")
            .otherwise("low_value"))


def age_group(age: Column | str) -> Column:
    """Age bands; under 18 falls in 18-24 and NULL in 65+."""
    a = _col(age)
    return (F.when(a < 25, "18-24").when(a < 35, "25-34").when(a < 45, "35-44")
            .when(a < 55, "45-54").when(a < 65, "55-64").otherwise("65+"))


def state_region(state: Column | str, regions: dict[str, list[str]] | None = None) -> Column:
    """US census region of an exact state code, else 'Other'."""
    return _lookup(state, regions or STATE_REGIONS, "Other")


def category_group(category: Column | str) -> Column:
    return _lookup(category, CATEGORY_GROUPS, "other")


def business_unit(group: Column | str) -> Column:
    g = _col(group)
    expr = None
    for label, unit in GROUP_UNITS.items():
        expr = F.when(g == label, unit) if expr is None else expr.when(g == label, unit)
    return expr.otherwise("general")


def category_type(category: Column | str) -> Column:
    return F.when(_col(category).isin(INCOME_CATEGORIES), "income").otherwise("expense")


def currency_type(code: Column | str) -> Column:
    return _lookup(code, CURRENCY_TYPES, "other")


def currency_region(code: Column | str) -> Column:
    return _lookup(code, CURRENCY_REGIONS, "Other")


def exchange_rate(code: Column | str) -> Column:
    """Units per US dollar as decimal(5,2); unknown and NULL codes give 1.00."""
    c = _col(code)
    expr = None
    for cur, rate in EXCHANGE_RATES.items():
        lit = F.lit(rate).cast("decimal(5,2)")
        expr = F.when(c == cur, lit) if expr is None else expr.when(c == cur, lit)
    return expr.otherwise(F.lit("1.00").cast("decimal(5,2)"))


def merchant_business_type(merchant: Column | str) -> Column:
    """First keyword contained anywhere in the lower-cased name wins."""
    name = F.lower(_col(merchant))
    expr = None
    for label, words in MERCHANT_KEYWORDS:
        cond = None
        for w in words:
            hit = name.contains(w)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("other")


def merchant_risk_rating(business_type: Column | str, category: Column | str) -> Column:
    bt = _col(business_type)
    cat = _col(category)
    low = bt.isin(LOW_RISK_TYPES) | ((bt == "retail") & cat.isin(LOW_RISK_RETAIL_CATEGORIES))
    return F.when(low, "low").otherwise("medium")


def value_category(tier: Column | str) -> Column:
    t = _col(tier)
    return F.when(t == "high_value", "premium").when(t == "medium_value", "standard").otherwise("basic")


def spending_pattern(avg: Column | str) -> Column:
    a = _col(avg)
    return F.when(a > 1000, "high_spender").when(a > 100, "medium_spender").otherwise("low_spender")


def frequency_pattern(count: Column | str) -> Column:
    n = _col(count)
    return F.when(n > 50, "frequent").when(n > 20, "regular").otherwise("occasional")


def risk_indicator(count: Column | str, avg: Column | str) -> Column:
    n, a = _col(count), _col(avg)
    return (F.when((n > 100) & (a > 500), "high_risk")
            .when((n > 50) & (a > 200), "medium_risk")
            .otherwise("low_risk"))


def risk_level_rank(rating: Column | str) -> Column:
    """1 for the highest rating level; unknown ratings rank last."""
    r = _col(rating)
    expr = None
    for i, level in enumerate(RISK_LEVELS, start=1):
        expr = F.when(r == level, i) if expr is None else expr.when(r == level, i)
    return expr.otherwise(len(RISK_LEVELS) + 1)


def _avg_above(total: Column, n: Column, k: int) -> Column:
    """Exact ``total / n > k`` without division; NULL when n is 0 or NULL."""
    return F.when(n > 0, total > F.lit(k) * n)


def spending_pattern_of(total: Column | str, n: Column | str) -> Column:
    """``spending_pattern`` of the average total / n, compared exactly."""
    t, c = _col(total), _col(n)
    return (F.when(_avg_above(t, c, 1000), "high_spender")
            .when(_avg_above(t, c, 100), "medium_spender")
            .otherwise("low_spender"))


def risk_indicator_of(count: Column | str, total: Column | str, n: Column | str) -> Column:
    """``risk_indicator`` with the average total / n compared exactly."""
    k, t, c = _col(count), _col(total), _col(n)
    return (F.when((k > 100) & _avg_above(t, c, 500), "high_risk")
            .when((k > 50) & _avg_above(t, c, 200), "medium_risk")
            .otherwise("low_risk"))
