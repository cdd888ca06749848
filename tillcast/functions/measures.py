"""Report-level measures as Spark SQL expressions.

Grouped, windowed and streaming aggregations share these expressions, so "holiday" and
"promotion day" are defined consistently. Flags are 0 or 1 and treat null inputs as false.
The other measures are null for reports that should be excluded from the aggregate.
"""

# The value of ``stateholiday`` that marks a public holiday.
HOLIDAY_CODE = "t"

OPEN = "if(open, 1, 0)"
CLOSED = "if(open, 0, 1)"
PROMO = "if(promo, 1, 0)"
SCHOOL_HOLIDAY = "if(schoolholiday, 1, 0)"
STATE_HOLIDAY = f"if(stateholiday = '{HOLIDAY_CODE}', 1, 0)"
HOLIDAY = f"if(schoolholiday OR stateholiday = '{HOLIDAY_CODE}', 1, 0)"
# Broader public holiday definition for sources that use letter codes.
CODED_HOLIDAY = "if(stateholiday NOT IN ('', '0'), 1, 0)"

SALES = "sales"
CUSTOMERS = "customers"
SALES_PER_CUSTOMER = "try_divide(sales, customers)"
PROMO_SALES = "if(promo, sales, NULL)"
PROMO_CUSTOMERS = "if(promo, customers, NULL)"
HOLIDAY_SALES = f"if({HOLIDAY} = 1, sales, NULL)"
SATURDAY_SALES = "if(dayofweek(date) = 7, sales, NULL)"
