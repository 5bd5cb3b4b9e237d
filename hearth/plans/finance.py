"""Finance models: staged postings and receipts, receipt matching, the posting
fact, the category dimension and the ledger reports built on them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.dates import day_boundaries, micros_of_day, utc_wall_clock, wall_clock
from hearth.functions.keys import date_key, surrogate_key, time_key
from hearth.functions.text import join_labels, null_sentinel
from hearth.operators.ordered import ordered_scan
from hearth.operators.relational import best_per_key, left_lookup, newest_version, shuffled, union_distinct
from hearth.session import cut_lineage

POSTING_COLUMNS = [
    "posting_id", "account_name", "posting_at", "description", "main_category", "category",
    "category_type", "expense_type", "amount", "balance", "currency", "counter_posting_id", "comment",
]

# Raw receipt header column -> (staged name, Spark type or None to keep the text).
RECEIPT_HEADER = [
    ("id", "id", "bigint"),
    ("type", "type", None),
    ("receiptId", "receipt_id", None),
    ("purchaseDateTimeString", "purchase_at", "utc"),
    ("orderNumber", "order_number", None),
    ("headerText", "header_text", None),
    ("footerText", "footer_text", None),
    ("price_amount", "price_amount", "decimal(18,2)"),
    ("price_vat", "price_vat", "decimal(18,2)"),
    ("price_currency", "price_currency", None),
    ("price_exchangeRate", "price_exchange_rate", "decimal(18,2)"),
    ("price_vatPercentage", "price_vat_percentage", "int"),
    ("price_vatRates", "price_vat_rates", None),
    ("merchant_merchantId", "merchant_id", None),
    ("merchant_storeId", "merchant_store_id", None),
    ("merchant_name", "merchant_name", None),
    ("merchant_address", "merchant_address", None),
    ("merchant_address2", "merchant_adress2", None),
    ("merchant_zipCode", "merchant_zip_code", None),
    ("merchant_city", "merchant_city", None),
    ("merchant_phoneNumber", "merchant_phone_number", None),
    ("merchant_registrationNumber", "merchant_registration_number", None),
    ("merchant_logo", "merchant_logo", None),
    ("merchant_country", "merchant_country", None),
    ("barcode_type", "barcode_type", None),
    ("barcode_value", "barcode_value", None),
    ("barcode_displayValue", "barcode_display_value", None),
    ("receiptImage_contentType", "receipt_image_content_type", None),
    ("receiptImage_bytes", "receipt_image_bytes", None),
    ("receiptImage_imageType", "receipt_image_image_type", None),
    ("receiptImage_columns", "receipt_image_columns", "int"),
    ("receiptImage_text", "receipt_image_text", None),
]
RECEIPT_COLUMNS = [out for _, out, _ in RECEIPT_HEADER]


# ---------------------------------------------------------------- staging


def stage_postings(raw: DataFrame) -> DataFrame:
    """Typed bank postings, one row per raw row.

    A corrected date (``CustomDate``) wins unless it is NULL or ``'None'``;
    ``'nan'`` balances, ``''`` counter ids and ``'None'`` comments become
    NULL.  Text is never trimmed or case-folded; dates are zone-less
    wall-clock.  Money is ``decimal(19,2)``.
    """
    custom = null_sentinel("CustomDate", "None")
    posting_at = F.when(custom.isNotNull(), wall_clock(custom)).otherwise(wall_clock("Date"))
    return raw.select(
        F.col("Id").cast("string").alias("posting_id"),
        F.col("AccountName").alias("account_name"),
        posting_at.alias("posting_at"),
        F.col("Description").alias("description"),
        F.col("MainCategoryName").alias("main_category"),
        F.col("CategoryName").alias("category"),
        F.col("CategoryType").alias("category_type"),
        F.col("ExpenseType").alias("expense_type"),
        F.col("Amount").cast("decimal(19,2)").alias("amount"),
        null_sentinel(F.col("Balance").cast("string"), "nan").try_cast("decimal(19,2)").alias("balance"),
        F.col("Currency").alias("currency"),
        null_sentinel("CounterEntryId", "").alias("counter_posting_id"),
        null_sentinel("Comment", "None").alias("comment"),
    )


def newest_receipts(raw: DataFrame) -> DataFrame:
    """Per ``receiptId``, the rows of its newest archive (greatest
    ``archive_modified_at``, then greatest ``source_archive``); repeats within
    that archive stay."""
    return newest_version(raw, ["receiptId"], ["archive_modified_at", "source_archive"])


def type_receipts(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Snake-case, typed receipt headers (32 columns, plus ``keep``); the
    purchase time is converted to UTC wall-clock."""
    cols = []
    for src, out, kind in RECEIPT_HEADER:
        c = F.col(src)
        if kind == "utc":
            c = utc_wall_clock(c)
        elif kind is not None:
            c = c.cast(kind)
        cols.append(c.alias(out))
    return raw.select(*cols, *keep)


def stage_receipts(raw: DataFrame) -> DataFrame:
    """Staged receipt headers: the newest archive's version of every receipt."""
    return type_receipts(newest_receipts(raw))


def stage_receipt_lines(raw: DataFrame) -> DataFrame:
    """One row per item line of each kept receipt; NULL or empty line lists
    give no row.  The product name is lower-cased; the whole line is kept.
    Sorted newest purchase first."""
    return receipt_lines(newest_receipts(raw)).orderBy(F.col("purchase_datetime").desc_nulls_last())


def receipt_lines(receipts: DataFrame) -> DataFrame:
    """Typed item lines of raw receipts, one row each."""
    lines = receipts.select(
        F.col("receiptId").alias("receipt_id"),
        utc_wall_clock("purchaseDateTimeString").alias("purchase_datetime"),
        F.col("merchant_name"),
        F.explode("receiptLines").alias("receipt_line"),
    )
    return lines.select(
        "receipt_id",
        "purchase_datetime",
        "merchant_name",
        F.col("receipt_line.lineNumber").cast("int").alias("line_number"),
        F.lower(F.col("receipt_line.name")).alias("product_name"),
        F.col("receipt_line.count").cast("double").alias("quantity"),
        F.col("receipt_line.itemPrice.amount").cast("double").alias("price"),
        F.col("receipt_line.totalPrice.amount").cast("double").alias("total_price"),
        "receipt_line",
    )


def product_price_history(raw: DataFrame) -> DataFrame:
    """What each product costs from month to month: purchases, lowest, highest
    and average price, and the average of its latest earlier month.  A receipt
    stored twice in its archive counts once, equal lines of a receipt each."""
    lines = receipt_lines(newest_receipts(raw).dropDuplicates(["receiptId"]))
    months = (
        lines.where(F.col("product_name").isNotNull() & F.col("price").isNotNull())
        .groupBy("product_name", F.date_format("purchase_datetime", "yyyy-MM").alias("month"))
        .agg(
            F.count("*").alias("purchases"),
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
            F.avg("price").alias("average_price"),
        )
    )
    earlier = Window.partitionBy("product_name").orderBy("month")
    return months.withColumn("previous_price", F.lag("average_price").over(earlier))


# ---------------------------------------------------------------- matching

def match_receipts(receipts: DataFrame, postings: DataFrame) -> DataFrame:
    """``(receipt_id, posting_id)``: at most one posting per receipt.

    A posting is a candidate when the receipt total equals the negated
    posting amount and the purchase lies from midnight five days before the
    posting day to 24 hours after the posting, both ends inclusive.  The
    candidate with the smallest signed day difference (posting day minus
    purchase day, -1 … 5) wins, then the smallest ``posting_id``.  Receipts
    without a candidate are absent; several receipts may claim one posting.

    Written without a band join: for day differences 0 … 5 every posting of
    that day is inside the range, and for -1 only those at or after the
    purchase's time of day.  Postings are reduced to one row per (amount, day)
    with the smallest id and the first and last time, and each receipt probes
    its seven candidate days by an equi-join.  Only a receipt whose time lies
    between the first and last posting of the day before needs more: it is
    sorted among that day's postings of its price, latest first, and takes the
    smallest id so far.  A price posted at many times of a day therefore gives a
    receipt no more candidates than any other.
    """
    p = postings.where(F.col("posting_at").isNotNull() & F.col("amount").isNotNull()).select(
        (-F.col("amount")).cast("decimal(19,2)").alias("_amt"),
        F.to_date("posting_at").alias("_pday"),
        micros_of_day("posting_at").alias("_ptod"),
        "posting_id",
    )
    days = p.groupBy("_amt", "_pday").agg(
        F.min("posting_id").alias("posting_id"), F.min("_ptod").alias("_first"), F.max("_ptod").alias("_last")
    )
    r = (
        receipts.where(F.col("purchase_at").isNotNull() & F.col("price_amount").isNotNull())
        .select(
            "receipt_id",
            F.col("price_amount").cast("decimal(19,2)").alias("_ramt"),
            F.col("purchase_at"),
        )
        .distinct()
        .select(
            "receipt_id",
            "_ramt",
            micros_of_day("purchase_at").alias("_rtod"),
            F.explode(F.sequence(F.lit(-1), F.lit(5))).alias("day_diff"),
            F.to_date("purchase_at").alias("_rday"),
        )
        .withColumn("_cday", F.date_add(F.col("_rday"), F.col("day_diff")))
    )
    # Stored once, as three steps below read it.
    met = cut_lineage(r.join(shuffled(days), (r["_ramt"] == days["_amt"]) & (r["_cday"] == days["_pday"])))
    whole_day = (F.col("day_diff") >= 0) | (F.col("_rtod") <= F.col("_first"))
    asking = met.where(~whole_day & (F.col("_rtod") <= F.col("_last"))).select(
        "_amt", "_pday", F.col("_rtod").alias("_tod"), F.lit(True).alias("_asks"), "receipt_id", "day_diff",
        F.lit(None).cast("string").alias("posting_id"),
    )
    asked = p.join(shuffled(asking.select("_amt", "_pday").distinct()), ["_amt", "_pday"], "left_semi").select(
        "_amt", "_pday", F.col("_ptod").alias("_tod"), F.lit(False).alias("_asks"), "posting_id"
    )
    # At one time of day postings come before receipts, which may claim them.
    later = ordered_scan(
        asking.unionByName(asked, allowMissingColumns=True),
        [F.col("_tod").desc(), F.col("_asks").asc()],
        by=["_amt", "_pday"],
        mins={"_smallest": "posting_id"},
    ).where("_asks").select("receipt_id", "day_diff", F.col("_smallest").alias("posting_id"))
    kept = ["receipt_id", "day_diff", "posting_id"]
    cand = met.where(whole_day).select(*kept).unionByName(later.select(*kept))
    return best_per_key(cand, ["receipt_id"], ["day_diff", "posting_id"], ["posting_id"])


def match_receipts_band(receipts: DataFrame, postings: DataFrame) -> DataFrame:
    """The same matching written literally as a range join (for testing the
    rewrite above on small inputs)."""
    r = receipts.select("receipt_id", "price_amount", "purchase_at").distinct()
    lo = F.to_date("posting_at").cast("timestamp_ntz") - F.make_dt_interval(F.lit(5))
    hi = F.col("posting_at") + F.make_dt_interval(F.lit(1))
    cand = r.join(
        postings.select("posting_id", "amount", "posting_at"),
        (r["price_amount"] == -postings["amount"]) & F.col("purchase_at").between(lo, hi),
    ).withColumn("day_diff", day_boundaries("purchase_at", "posting_at"))
    return best_per_key(cand, ["receipt_id"], ["day_diff", "posting_id"], ["posting_id"])


# ---------------------------------------------------------------- marts


def dim_category(postings: DataFrame) -> DataFrame:
    """Distinct (category, main category, category type, expense type) of
    postings with a category other than NULL or ``'None'``; ``category_id``
    hashes the category alone, so one category under two main categories
    gives two rows with one key."""
    cats = postings.where(F.col("category").isNotNull() & (F.col("category") != "None")).select(
        "category", "main_category", "category_type", "expense_type"
    ).distinct()
    return cats.select(surrogate_key("category").alias("category_id"), "*")


def fct_postings(postings: DataFrame, matches: DataFrame, receipts: DataFrame) -> DataFrame:
    """Posting facts with date, time, category, receipt and merchant keys.

    One row per posting and matching receipt (a posting claimed by two
    receipts gives two), times each staged row of that receipt.  Missing
    receipts give the key of a NULL value, never NULL.  The merchant key
    hashes merchant id, ``|`` and address; the store id is not used.
    """
    with_counter = left_lookup(
        postings, postings, ["counter_posting_id"], ["posting_id"], {"counter_account_name": "account_name"},
        grows=True, salt_by=["posting_id"],
    )
    with_match = left_lookup(
        with_counter, matches, ["posting_id"], ["posting_id"], {"_receipt_id": "receipt_id"},
        grows=True, salt_by=["posting_id"],
    )
    with_receipt = left_lookup(
        with_match,
        receipts,
        ["_receipt_id"],
        ["receipt_id"],
        {"_merchant_key": "merchant_id", "_merchant_address": "merchant_address"},
        grows=True,
        salt_by=["posting_id"],
    )
    merchant = F.concat(F.col("_merchant_key"), F.lit("|"), F.col("_merchant_address"))
    return with_receipt.select(
        date_key("posting_at").alias("calendar_posting_id"),
        time_key("posting_at").alias("time_posting_id"),
        surrogate_key("category").alias("category_id"),
        surrogate_key("_receipt_id").alias("receipt_id"),
        surrogate_key(merchant).alias("merchant_id"),
        "account_name",
        "description",
        "amount",
        "balance",
        "currency",
        "comment",
        "counter_account_name",
    )


@dataclass(frozen=True)
class LedgerSpec:
    """Parameters of a published ledger: the account, counter-account rules
    applied before the ``Saving`` rule, and the opening row."""

    account: str = "Household Budget"
    counter_rules: tuple[tuple[str, str], ...] = (("Salary Account", "Income"), ("Building Account", "Expense"))
    saving_as: tuple[str, str] = ("Saving", "Expense")
    opening: tuple = field(
        default=(
            dt.datetime(1999, 1, 1), "1900-1", "balance correction", "household budget", None,
            "Hidden", "Income", "Account Transfer", "7042.32",
        )
    )


LEDGER_COLUMNS = [
    "date_actual", "month", "description", "account_name", "counter_account_name",
    "main_category", "category_type", "category", "amount",
]


def actuals(facts: DataFrame, dim_cal: DataFrame, dim_cat: DataFrame, spec: LedgerSpec = LedgerSpec()) -> DataFrame:
    """One account's ledger with reclassified types, an opening row and a
    recomputed running balance.

    Facts of the account are joined to the calendar (bounded by its date
    range, broadcast) and to the category dimension (a repeated key
    multiplies rows).  The opening row is added and equal rows merge
    (``UNION`` semantics: two identical purchases on a day become one row).
    ``balance`` runs over date ascending with NULL dates last, ties broken by
    the other columns, and the result is returned newest first.
    """
    f = facts.where(F.col("account_name") == F.lit(spec.account))
    cal = dim_cal.select(
        "calendar_id", "date_actual", F.col("year").alias("_year"), F.col("month_zero_added").alias("_mz")
    )
    f = left_lookup(
        f, cal, ["calendar_posting_id"], ["calendar_id"],
        {"date_actual": "date_actual", "_year": "_year", "_mz": "_mz"}, broadcast=True,
    )
    f = left_lookup(
        f, dim_cat, ["category_id"], ["category_id"],
        {"_main": "main_category", "_ctype": "category_type", "_cat": "category"},
    )
    ctype = None
    for counter, label in spec.counter_rules:
        cond = F.col("counter_account_name") == F.lit(counter)
        ctype = F.when(cond, F.lit(label)) if ctype is None else ctype.when(cond, F.lit(label))
    ctype = ctype.when(F.col("_ctype") == F.lit(spec.saving_as[0]), F.lit(spec.saving_as[1])).otherwise(
        F.col("_ctype")
    )
    rows = f.select(
        F.col("date_actual"),
        join_labels("-", "_year", "_mz").alias("month"),
        "description",
        "account_name",
        "counter_account_name",
        F.col("_main").alias("main_category"),
        ctype.alias("category_type"),
        F.col("_cat").alias("category"),
        F.col("amount").cast("decimal(10,2)").alias("amount"),
    )
    spark = facts.sparkSession
    o = spec.opening
    opening = spark.range(1).select(
        F.lit(o[0]).cast("timestamp_ntz").alias("date_actual"),
        *[F.lit(v).cast("string").alias(n) for n, v in zip(LEDGER_COLUMNS[1:8], o[1:8])],
        F.lit(o[8]).cast("decimal(10,2)").alias("amount"),
    )
    ledger = union_distinct(rows, opening)
    order = [F.col(c).asc_nulls_last() for c in LEDGER_COLUMNS]
    scanned = ordered_scan(ledger, order, seq="_seq", sums={"balance": "amount"})
    return scanned.orderBy(F.col("date_actual").desc_nulls_last(), F.col("_seq").desc()).drop("_seq")


def all_accounts_ledger(postings: DataFrame) -> DataFrame:
    """Every posting with its position and running balance within its
    account (by posting time, NULL times last, then posting id)."""
    base = postings.select("account_name", "posting_id", "posting_at", "amount")
    order = [F.col("posting_at").asc_nulls_last(), F.col("posting_id").asc_nulls_last()]
    return ordered_scan(base, order, by=["account_name"], seq="seq", sums={"balance": "amount"}).select(
        "account_name", "posting_id", "posting_at", "amount", "seq", "balance"
    )


def merchant_monthly_spend(matches: DataFrame, receipts: DataFrame, postings: DataFrame) -> DataFrame:
    """Spending per merchant and posting month from matched receipts: the
    sum of matched posting amounts (a posting claimed by two receipts counts
    twice) and the number of distinct receipts."""
    merchants = receipts.select("receipt_id", "merchant_name").distinct()
    pairs = matches.join(merchants, "receipt_id").join(
        postings.select("posting_id", "amount", "posting_at"), "posting_id"
    )
    return pairs.groupBy("merchant_name", F.date_format("posting_at", "yyyy-MM").alias("month")).agg(
        F.sum("amount").cast("decimal(38,2)").alias("spend"),
        F.count_distinct("receipt_id").cast("bigint").alias("receipts"),
    )


def unmatched_receipts(receipts: DataFrame, matches: DataFrame) -> DataFrame:
    """Receipts no posting accounts for: distinct (receipt id, purchase
    time, total, merchant) of receipts absent from the matches."""
    return (
        receipts.join(matches.select("receipt_id"), "receipt_id", "left_anti")
        .select("receipt_id", "purchase_at", "price_amount", "merchant_name")
        .distinct()
    )
