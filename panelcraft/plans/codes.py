"""Survey codes the coverage analyses test, in one place.

Values are those of the person extract's codebook.
"""

from pyspark.sql import functions as F

# hcovany: any health insurance coverage.
UNINSURED = 1
INSURED = 2
# hinscaid / hinscare: Medicaid / Medicare coverage.
HAS_PROGRAM = 2
NO_PROGRAM = 1
# race: 1 is white; every other code is non-white.
WHITE = 1
# sex: 1 is male.
MALE = 1
# marst: codes below 3 are married.
MARRIED_BELOW = 3
# educ: 10 is exactly four years of college (11 is more).
COLLEGE_FOUR_YEARS = 10

# The first and last survey years the state comparisons use.
START_YEAR = 2008
END_YEAR = 2018
# Medicare eligibility age, and the neighbouring age compared with it.
SENIOR_AGE = 65
PRE_SENIOR_AGE = 64
# Years after which the coverage reforms apply.
REFORM_AFTER_YEAR = 2010
# Income threshold and working-age band of the low-income share.
LOW_INCOME_BELOW = 20000
WORKING_AGE_ABOVE = 25
WORKING_AGE_BELOW = 65
# Lower edges of the total-income bands after the first (which holds every
# income below 20000, negatives included), and the bands' labels.
# Code of persons who were not asked for an income.
INCOME_NOT_APPLICABLE = 9999999
INCOME_BAND_EDGES = [20000, 50000, 100000]
INCOME_BAND_LABELS = ["under 20000", "20000 to 49999", "50000 to 99999", "100000 and over"]

# Display codes of the coverage-count figure: uninsured is '3', insured '2'.
FIGURE_UNINSURED = "3"
FIGURE_INSURED = "2"
# Labels of those display codes.
FIGURE_LABELS = {"3": "No coverage", "2": "With coverage"}
# Status names of the coverage-change table.
STATUS_NAMES = {"3": "no insurance", "2": "with insurance"}

# Age bands of the coverage-by-age-band table: (label, lowest age, highest
# age), both ends included; None means open-ended.
AGE_BANDS = [
    ("0-18", 0, 18),
    ("19-25", 19, 25),
    ("26-64", 26, 64),
    ("65+", 65, None),
]

# Coded person columns the codebook describes.
CODED_COLUMNS = ["sex", "marst", "race", "educ", "hcovany", "hinscaid", "hinscare"]


def insured(col: str = "hcovany"):
    return F.col(col) == INSURED


def uninsured(col: str = "hcovany"):
    return F.col(col) == UNINSURED
