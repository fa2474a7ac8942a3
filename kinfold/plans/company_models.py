"""Models that predict missing company attributes.

Each company is scored by a model trained without its label, so the labelled companies provide
a held-out estimate of model quality.
"""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.keys import words
from kinfold.functions.sql import weighted_mode
from kinfold.operators.frames import with_columns, melt, aggregate_by, union_all
from kinfold.operators.skew import lookup_join
from kinfold.session import run_concurrently
from kinfold.sources.dataset import staged_feed
from kinfold.sources.scratch import materialize, output_folder
from kinfold.sources.tables import report_metrics

# Predictions are null if there are fewer labelled companies than this.
MIN_TRAINING_EXAMPLES = 10

# Smooth each industry's word counts with this many pseudo-counts from the global distribution.
PRIOR_WORDS = 1_000

NUM_FOLDS = 5
CATEGORY_SLOTS = 256
# Predicted revenue is clamped between 1 and e to this power, roughly the largest 64-bit value.
MAX_LOG_REVENUE = 43


def _read_acme_with_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_feed(spark, data_dir, "acme").filter("company_domain IS NOT NULL")


def _modes_by_domain(acme: DataFrame, **exprs: str) -> DataFrame:
    """Return one row per domain with the most frequent non-null value of each expression."""
    value_counts = union_all(
        aggregate_by(
            with_columns(acme, **{name: expr}), ["company_domain", name], n="count(*)"
        )
        for name, expr in exprs.items()
    )
    modes = aggregate_by(
        value_counts,
        ["company_domain"],
        **{name: weighted_mode(name, "n") for name in exprs},
    )
    return materialize(modes, "companies")


def _predict_industries(acme: DataFrame, companies: DataFrame) -> DataFrame:
    """Predict industries with leave-one-out naive Bayes over company name and job title tokens.

    The model is a table of counts, so leaving one company out is a subtraction. Every company
    also gets an empty token, whose counts act as the class prior.
    """
    term_keys = ["source", "word"]
    texts = melt(acme, ["company_domain"], ("company_name", "title"), "source", "text")
    tokens = texts.distinct().selectExpr(
        "company_domain", "source", f"explode({words('text')}) AS word"
    )
    company_terms = tokens.distinct().union(
        companies.selectExpr("company_domain", "''", "''")
    )
    company_terms = materialize(
        lookup_join(company_terms, companies, ["company_domain"]), "company-words"
    )

    term_priors = aggregate_by(
        company_terms,
        term_keys,
        prior=f"count(*) / {company_terms.count()} * {PRIOR_WORDS}",
    )
    labelled = with_columns(company_terms, industry="known_industry").filter(
        "industry IS NOT NULL"
    )
    term_counts = lookup_join(
        aggregate_by(labelled, [*term_keys, "industry"], n="count(*)"),
        term_priors,
        term_keys,
    )
    industry_totals = aggregate_by(
        labelled, ["industry"], total="count(*)", members="count_if(word = '')"
    )
    doc_lengths = aggregate_by(company_terms, ["company_domain"], length="count(*)")

    scored = aggregate_by(
        with_columns(
            lookup_join(company_terms, term_counts, term_keys, "inner"),
            own="INT(known_industry <=> industry)",
        ),
        ["company_domain", "industry", "own"],
        fit="sum(log1p((n - own) / prior))",
    )
    scored = lookup_join(scored, industry_totals, ["industry"]).filter("members > own")
    scored = with_columns(
        scored.join(doc_lengths, "company_domain"),
        score=f"fit - length * log(total - own * length + {PRIOR_WORDS})",
    )
    odds = with_columns(
        scored, odds="exp(score - max(score) OVER (PARTITION BY company_domain))"
    )
    return aggregate_by(
        odds,
        ["company_domain"],
        predicted_industry=weighted_mode("industry", "odds"),
        confidence="1 / sum(odds)",
    )


def predict_company_industry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each company domain's industry from its names and its contacts' job titles.

    Writes the held-out accuracy to ``industry_metrics``.
    """
    acme = _read_acme_with_domain(spark, data_dir)
    companies = _modes_by_domain(acme, known_industry="company_industry")
    if companies.filter("known_industry IS NOT NULL").count() < MIN_TRAINING_EXAMPLES:
        result = with_columns(
            companies, predicted_industry="STRING(NULL)", confidence="DOUBLE(NULL)"
        )
    else:
        predictions = _predict_industries(acme, companies)
        result = materialize(
            companies.join(predictions, "company_domain"), "industries"
        )
    metrics = aggregate_by(
        result,
        [],
        labelled_companies="count(known_industry)",
        accuracy="avg(INT(predicted_industry = known_industry))",
    )
    report_metrics(metrics, f"{output_folder(spark, out_dir)}/industry_metrics")
    return result


def _predict_revenues(companies: DataFrame) -> DataFrame:
    """Regress log revenue on log head count, industry and country, one model per held-out fold."""
    # Reseed until labelled rows span multiple folds, so that no training set is empty.
    seed = 0
    while True:
        with_folds = with_columns(
            companies, fold=f"pmod(xxhash64({seed}, company_domain), {NUM_FOLDS})"
        )
        if (
            with_folds.filter("known_revenue IS NOT NULL")
            .select("fold")
            .distinct()
            .count()
            > 1
        ):
            break
        seed += 1

    features = with_columns(
        with_folds, size="log(employees)", label="log(known_revenue)"
    )
    hasher = FeatureHasher(
        inputCols=["industry", "country"],
        outputCol="categories",
        numFeatures=CATEGORY_SLOTS,
    )
    assembler = VectorAssembler(inputCols=["size", "categories"], outputCol="features")
    features = assembler.transform(hasher.transform(features))

    def fit_predict_fold(fold: int) -> DataFrame:
        training_set = features.filter(f"fold <> {fold} AND label IS NOT NULL")
        model = LinearRegression(solver="normal", regParam=0.01).fit(training_set)
        return model.transform(features.filter(f"fold = {fold}"))

    predictions = union_all(
        run_concurrently(
            features.sparkSession, fit_predict_fold, range(NUM_FOLDS)
        ).values()
    )
    revenue_expr = (
        f"exp(least(greatest(prediction, 0), {MAX_LOG_REVENUE})) AS predicted_revenue"
    )
    return materialize(
        predictions.selectExpr(*companies.columns, revenue_expr), "revenues"
    )


def predict_company_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the revenue of each company domain that has a head count.

    Writes the held-out error to ``revenue_metrics``.
    """
    companies = _modes_by_domain(
        _read_acme_with_domain(spark, data_dir),
        employees="IF(company_employees > 0, company_employees, NULL)",
        known_revenue="IF(company_revenue > 0, company_revenue, NULL)",
        industry="company_industry",
        country="country",
    ).filter("employees IS NOT NULL")
    if companies.filter("known_revenue IS NOT NULL").count() < MIN_TRAINING_EXAMPLES:
        result = with_columns(companies, predicted_revenue="DOUBLE(NULL)")
    else:
        result = _predict_revenues(companies)
    abs_log2_error = "abs(log2(predicted_revenue / known_revenue))"
    metrics = aggregate_by(
        result,
        [],
        labelled_companies="count(known_revenue)",
        typical_error_factor=f"pow(2, avg({abs_log2_error}))",
        within_factor_two=f"avg(INT({abs_log2_error} <= 1))",
    )
    report_metrics(metrics, f"{output_folder(spark, out_dir)}/revenue_metrics")
    return result.selectExpr(
        "company_domain", "employees", "known_revenue", "predicted_revenue"
    )
