"""The column groups that identify things. Every table and operator uses these names.

``assessor_id`` is the person who reviews, ``user_id`` the person being reviewed and ``asset_id``
the submission under review.
"""

ASSIGNMENT = ["course_id", "assignment_id"]
RUBRIC = ["course_id", "rubric_id"]
CRITERION = [*RUBRIC, "criterion_id"]

STUDENT = ["course_id", "user_id"]
REVIEWER = ["course_id", "assessor_id"]
SUBMISSION = [*ASSIGNMENT, "asset_id"]

# One person's duty to review one submission.
TASK = [*ASSIGNMENT, "assessor_id", "asset_id"]

# An assessment belongs to a review when the two agree on all of these.
MATCH = [*RUBRIC, "assessor_id", "asset_id"]

# One paged request to the platform, and one page of it.
LISTING = ["endpoint", "course_id", "assignment_id", "rubric_id"]
PAGE = [*LISTING, "page_no"]

ASSESSMENT_ORDER = ["page_id", "assessment_pos"]
MATCH_ORDER = ["seq", *ASSESSMENT_ORDER]
EVENT_ORDER = ["event_time", "event_id"]
