"""Profit after the cost of ingredients and wages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, when
from pyspark.sql.types import DecimalType

from tillbook.functions.numeric import MONEY, divide_rounded, sum_or_zero
from tillbook.functions.temporal import HOUR
from tillbook.operators.common.lines import filter_dated_lines, item_totals
from tillbook.operators.workforce.duties import duties

UNIT_COST_TYPE = DecimalType(24, 6)


def unit_costs(recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Compute the ingredient ``unit_cost`` of each ``sku`` that has a recipe.

    Each recipe row is rounded to six decimal places. The cost is null, never partial, if an
    ingredient is unknown, has no price or has no positive pack size.
    """
    weight = when(col("ing_weight") > 0, col("ing_weight"))
    cost = divide_rounded(col("quantity") * col("ing_price"), weight, UNIT_COST_TYPE)
    return (
        recipes.join(ingredients, "ing_id", "left")
        .groupBy(col("recipe_id").alias("sku"))
        .agg(
            when(bool_and(cost.isNotNull()), F.sum(cost))
            .cast(UNIT_COST_TYPE)
            .alias("unit_cost")
        )
    )


def item_profit(
    lines: DataFrame, menu: DataFrame, recipes: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Compute revenue minus ingredient cost per sold item; null if the cost is not fully known."""
    profit = F.round(col("revenue") - col("units") * col("unit_cost"), 2).cast(MONEY)
    return (
        item_totals(lines, menu)
        .join(unit_costs(recipes, ingredients), "sku", "left")
        .select("item_id", "units", "revenue", "unit_cost", profit.alias("profit"))
    )


def menu_engineering(
    lines: DataFrame,
    menu: DataFrame,
    recipes: DataFrame,
    ingredients: DataFrame,
    popular_percent: int = 70,
) -> DataFrame:
    """Assign each sold, fully costed item a ``role`` by popularity and margin within its category.

    An item is popular if it sells at least ``popular_percent`` of its category's mean units, and
    profitable if its margin is at least the category's unit-weighted average (Kasavana and Smith,
    "Menu Engineering", 1982). A ``star`` is both, a ``workhorse`` only popular, a ``puzzle`` only
    profitable, and a ``dog`` neither. Ranking by units alone would suggest removing puzzles, which
    are worth promoting instead.
    """
    category_window = Window.partitionBy("item_cat")
    units = col("units")
    margin = col("unit_margin")
    category_units = F.sum(units).over(category_window)
    is_popular = (
        units * count("*").over(category_window) * 100
        >= category_units * popular_percent
    )
    is_profitable = margin * category_units >= F.sum(margin * units).over(
        category_window
    )
    role = (
        when(is_popular & is_profitable, "star")
        .when(is_popular, "workhorse")
        .when(is_profitable, "puzzle")
        .otherwise("dog")
    )
    return (
        item_totals(lines, menu)
        .join(unit_costs(recipes, ingredients).dropna(), "sku")
        .withColumn(
            "unit_margin", (col("item_price") - col("unit_cost")).cast(UNIT_COST_TYPE)
        )
        .select("item_cat", "item_id", "item_name", units, margin, role.alias("role"))
    )


def daily_profit(
    lines: DataFrame,
    menu: DataFrame,
    recipes: DataFrame,
    ingredients: DataFrame,
    rota: DataFrame,
    shifts: DataFrame,
    staff: DataFrame,
) -> DataFrame:
    """Compute revenue minus ingredient and wage costs for each date with a sale or a duty.

    Unknown costs count as 0; ``uncosted_units`` and ``unrated_duties`` count the affected units
    and duties. Every duty is paid in full on its roster date. Costs are rounded once per date.
    """
    sales = (
        item_totals(filter_dated_lines(lines), menu, "sale_date")
        .join(unit_costs(recipes, ingredients), "sku", "left")
        .select(
            col("sale_date").alias("business_date"), "revenue", "units", "unit_cost"
        )
    )
    seconds = (col("end_sec") - col("start_sec")).alias("seconds")
    labor = (
        duties(rota, shifts)
        .join(staff, "staff_id")
        .select(col("work_date").alias("business_date"), seconds, "sal_per_hour")
    )
    units = col("units")
    cost = col("unit_cost")
    rate = col("sal_per_hour")
    profit = col("revenue") - col("ingredient_cost") - col("wage_cost")
    return (
        sales.unionByName(labor, allowMissingColumns=True)
        .groupBy("business_date")
        .agg(
            sum_or_zero("revenue").cast(MONEY).alias("revenue"),
            F.round(sum_or_zero(units * cost), 2).cast(MONEY).alias("ingredient_cost"),
            sum_or_zero(when(cost.isNull(), units)).alias("uncosted_units"),
            divide_rounded(sum_or_zero(rate * col("seconds")), HOUR).alias("wage_cost"),
            count(when(rate.isNull(), col("seconds"))).alias("unrated_duties"),
        )
        .withColumn("profit", profit.cast(MONEY))
    )
