"""Fixed values of the shop's data format, kept together as configuration.

Field labels and meta keys below are the stored data format and must match it
exactly.  Product IDs are the shop's defaults; every operator that uses one
takes it as a parameter.
"""

# Characters the shop treats as surrounding whitespace when trimming:
# space, tab, line feed, carriage return, NUL and vertical tab.
TRIM_CHARS = " \t\n\r\x00\x0b"

# Calculator row labels.
MARKER_LABELS = ("Snake Identifier(User Defined)", "Reptile Identifier(User Defined)")
FORM_MARKER_LABEL = "Snake Identifier(User Defined)"
MAIN_TEST_LABEL = "Select Test"
SECONDARY_TEST_LABEL = "Add Secondary Test For Same Shed"
PICK3_TEST_LABEL = "Pick 3 Tests"
TEST_LABELS = (MAIN_TEST_LABEL, SECONDARY_TEST_LABEL, PICK3_TEST_LABEL)
GENETICS_LABEL = "Known Genetics"
COMMENT_LABEL = "Comment"
TOTAL_LABEL = "Total"
HEADER_LABEL = "SNAKES/TESTS"
# Old form rows: one label is dropped and one renamed when a form is upgraded.
FORM_DROPPED_LABEL = "Add More Snakes/Tests."
FORM_OLD_SECONDARY_LABEL = "Add Secondary Test"

# Item meta keys.
PANEL_KEY = "snakes_panel"
CALC_KEY = "ccb_calculator"
FORM_HISTORY_KEY = "_gravity_forms_history"
PRODUCT_KEY = "_product_id"
LINE_TOTAL_KEY = "_line_total"
MAIN_RESULT_PREFIX = "_main_test_result_"
SUB_RESULT_PREFIX = "_sub_test_result_"

# Order meta keys.
CUSTOMER_KEY = "_customer_user"
FIRST_NAME_KEY = "_billing_first_name"
LAST_NAME_KEY = "_billing_last_name"
EMAIL_KEY = "_billing_email"

# Post types.
ORDER_TYPE = "shop_order"
REFUND_TYPE = "shop_order_refund"
ORDER_LIKE_TYPES = (ORDER_TYPE, REFUND_TYPE)

# Default export statuses (without the "wc-" prefix).
DEFAULT_STATUSES = ("completed", "processing", "on-hold")

# Products: the panels that qualify an order for the wide export, the products
# whose quantity is locked, and the sexing product with its implied test.
PANEL_PRODUCTS = (1020, 4403, 5962)
LOCKED_PRODUCTS = (1020, 4403)
SEXING_PRODUCT = 5593
IMPLIED_SEX_TEST = "Colubrid Sex"

# Allowed result values: genotype results, sex results, and the three workflow
# values both share.
WORKFLOW_RESULTS = ("Need new shed", "Rerun in progress", "Shed Not Received")
GENOTYPE_RESULTS = ("Heterozygous", "Homozygous", "Negative") + WORKFLOW_RESULTS
SEX_RESULTS = ("Female", "Male") + WORKFLOW_RESULTS

# Storefront limits.
MAX_HAND_PICKED_TESTS = 10
LABELS_PER_PAGE = 5
EDIT_DEBOUNCE_GAP = "300 milliseconds"

# Worklist and result-sheet header.
WORKLIST_COLUMNS = ("Customer Name", "Snake ID", "Unique ID", "Test", "Result")
