"""The bank's customer feature groups.

* ``product_web_visits_count`` - visits to product pages per look-back
  window, one count per product keyword (table ``product_features``).
* ``transactions_sum_amount`` - card amounts per look-back window, both
  window ends excluded (table ``product_features``).
* ``visit_variety`` and ``payment_size`` - how many different pages a customer visits
  and a typical card amount, both estimated (table ``customer_profile``).
* ``customer_email`` - the current e-mail address (table ``simple_features``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import EMAIL_VALID_PATTERN, contains_keyword
from tidemark.operators.assemble import attribute_features
from tidemark.operators.quality import AverageFailsBelow, InvalidCount, MissingPercent
from tidemark.operators.spine import id_partitions, spine_keys
from tidemark.operators.windowed import WindowedColumn, windowed_agg
from tidemark.plans.specs import Entity, FeatureGroup, FeatureSpec, RunParams

CUSTOMER = Entity("customer", "customer_id")
ACCOUNT = Entity("account", "account_id")

# Product keywords searched in visited URLs (Czech: investments, loans, mortgages).
PRODUCTS = ("investice", "pujcky", "hypoteky")
# Look-back windows of the visit counts and of the transaction sums.
VISIT_WINDOWS = ("14d", "30d", "90d")
TRANSACTION_WINDOWS = ("30d", "60d", "90d")


def declared_columns(group: FeatureGroup, value: Callable[[Mapping[str, str]], Column], agg: str = "sum") -> list[tuple[str, WindowedColumn]]:
    """The aggregates of a group's declared features, each with its window.

    ``value`` gives a feature's event expression from its placeholders.
    """
    return [(placed["time_window"], WindowedColumn(name, value(placed), agg)) for name, _, placed in group.expanded()]


def visit_counts(
    visits: DataFrame,
    spine: DataFrame,
    params: RunParams,
    dense: bool = True,
    grain: str = "auto",
    products: Sequence[str] = PRODUCTS,
) -> DataFrame:
    """Counts of visits whose lower-cased URL contains each product keyword.

    Window ``(ts - w, ts]``; a URL may count for several keywords.
    """
    return windowed_agg(
        visits,
        spine,
        time_col="visit_timestamp",
        columns=declared_columns(web_visits_group(products), lambda placed: contains_keyword("url", placed["product"]).cast("int")),
        closed="right",
        dense=dense,
        as_of=params.single_time,
        grain=grain,
        as_of_times=params.as_of_times or None,
        time_range=params.time_range,
    )


def transaction_sums(
    transactions: DataFrame,
    spine: DataFrame,
    params: RunParams,
    dense: bool = True,
    cutoff="row",
    grain: str = "auto",
) -> DataFrame:
    """Sums of ``amount_czk`` over ``(ts - w, ts)``, both ends excluded."""
    return windowed_agg(
        transactions,
        spine,
        time_col="process_date",
        columns=declared_columns(TRANSACTIONS_GROUP, lambda _: F.col("amount_czk")),
        closed="neither",
        dense=dense,
        cutoff=cutoff,
        as_of=params.single_time if cutoff == "row" else None,
        grain=grain,
        as_of_times=(params.as_of_times or None) if cutoff == "row" else None,
        time_range=params.time_range if cutoff == "row" else None,
    )


def _visits_group(
    inputs: Mapping[str, DataFrame], spine: DataFrame, params: RunParams, products: Sequence[str] = PRODUCTS
) -> DataFrame:
    return visit_counts(inputs["web_visits"], spine, params, dense=True, grain=params.grain, products=products)


def _transactions_group(inputs: Mapping[str, DataFrame], spine: DataFrame, params: RunParams) -> DataFrame:
    return transaction_sums(inputs["card_transactions"], spine, params, dense=True, grain=params.grain)


def _email_group(inputs: Mapping[str, DataFrame], spine: DataFrame, params: RunParams) -> DataFrame:
    if params.as_of_times:
        # The many times of an id stay together for the keys and the join by id.
        spine = spine.repartition(id_partitions(spine), "customer_id")
    keys = spine_keys(spine)
    return attribute_features(inputs["bank_customers"], keys, ["customer_email"])


WEB_VISITS_GROUP = FeatureGroup(
    name="product_web_visits_count",
    entity=CUSTOMER,
    table="product_features",
    category="web_visits",
    features=(
        FeatureSpec(
            "{product}_web_visits_count_in_last_{time_window}",
            "Number of {product} web visits in last {time_window}",
            fillna_with=0,
        ),
    ),
    compute=_visits_group,
    placeholders=(("time_window", VISIT_WINDOWS), ("product", PRODUCTS)),
)



def web_visits_group(products: Sequence[str]) -> FeatureGroup:
    """The visit-count group for other products than the usual ones."""
    return replace(
        WEB_VISITS_GROUP,
        compute=partial(_visits_group, products=products),
        placeholders=(("time_window", VISIT_WINDOWS), ("product", tuple(products))),
    )


TRANSACTIONS_GROUP = FeatureGroup(
    name="transactions_sum_amount",
    entity=CUSTOMER,
    table="product_features",
    category="transactions",
    features=(
        FeatureSpec(
            "transactions_sum_amount_in_last_{time_window}",
            "Total volume of transactions in last {time_window}",
            fillna_with=0,
        ),
    ),
    compute=_transactions_group,
    placeholders=(("time_window", TRANSACTION_WINDOWS),),
    # Declared quality checks of the group, in declaration order.
    checks=(
        MissingPercent("transactions_sum_amount_in_last_30d", 5),
        AverageFailsBelow("transactions_sum_amount_in_last_30d", 5000),
        MissingPercent("transactions_sum_amount_in_last_60d", 10),
        MissingPercent("transactions_sum_amount_in_last_90d", 15),
    ),
)

EMAIL_GROUP = FeatureGroup(
    name="customer_email",
    entity=CUSTOMER,
    table="simple_features",
    category="personal",
    features=(FeatureSpec("customer_email", "User's email", tags=("email", "sensitive")),),
    compute=_email_group,
    checks=(InvalidCount("customer_email", EMAIL_VALID_PATTERN),),
)

def _profile_group(events: str, time_col: str, column: str, agg: str, closed: str, group: Callable[[], FeatureGroup]):
    """Computes a group whose features are one aggregate of one column."""

    def compute(inputs: Mapping[str, DataFrame], spine: DataFrame, params: RunParams) -> DataFrame:
        return windowed_agg(
            inputs[events],
            spine,
            time_col=time_col,
            columns=declared_columns(group(), lambda _: F.col(column), agg),
            closed=closed,
            dense=True,
            as_of=params.single_time,
            grain=params.grain,
            as_of_times=params.as_of_times or None,
            time_range=params.time_range,
        )

    return compute


VISIT_VARIETY_GROUP = FeatureGroup(
    name="visit_variety",
    entity=CUSTOMER,
    table="customer_profile",
    category="web_visits",
    features=(
        FeatureSpec("web_visits_distinct_urls_in_last_{time_window}", "Estimated number of different pages visited in last {time_window}", fillna_with=0),
    ),
    compute=_profile_group("web_visits", "visit_timestamp", "url", "distinct", "right", lambda: VISIT_VARIETY_GROUP),
    placeholders=(("time_window", VISIT_WINDOWS),),
)

PAYMENT_SIZE_GROUP = FeatureGroup(
    name="payment_size",
    entity=CUSTOMER,
    table="customer_profile",
    category="transactions",
    features=(FeatureSpec("transactions_median_amount_in_last_{time_window}", "Estimated median card amount in last {time_window}"),),
    compute=_profile_group("card_transactions", "process_date", "amount_czk", "median", "neither", lambda: PAYMENT_SIZE_GROUP),
    placeholders=(("time_window", TRANSACTION_WINDOWS),),
)

# Every customer group whose features segments and models use, in the order a full run computes them.
CUSTOMER_GROUPS = (EMAIL_GROUP, WEB_VISITS_GROUP, TRANSACTIONS_GROUP)
