"""Small random tables with as much dirty data as the schemas allow.

IDs are drawn from small ranges, so duplicates, key collisions and cross-course references are far
more common than in real exports. All content, including the corrupted response bodies, is synthetic.
"""

import itertools
import json
import math
import random

from tests.builders import (
    make_assessment,
    assignment,
    make_timestamp,
    page,
    review,
    rubric,
)

TEXTS = [
    "",
    " \t\r\n",
    "ok",
    " OK ",
    'say "why", then stop',
    "line one\r\nline two\rthree\n",
    "back\\slash, %s and `tick`.",
    "Très bien 🙂 图表",
    "User Not Found",
    "The argument needs more evidence.",
    "the  ARGUMENT needs\tmore evidence. ",
]
POINTS = [0.0, 1.0, 2.5, 4.0, 5.0, 5.0, 7.25, 10.0, 10.0, 12.0, -1.0]
STATES = [
    "completed",
    "completed",
    "assigned",
    "assigned",
    "Completed",
    "completed ",
    "deleted",
]
CRITERIA = ["_1", "_2", "_3", "é", "Z"]

COURSES = [1, 2, 3]
USER_IDS = range(1, 7)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    collusion_tables = _make_collusion_tables()
    return {
        name: rows + collusion_tables.get(name, [])
        for name, rows in _TableGenerator(seed).tables().items()
    }


def _make_collusion_tables() -> dict[str, list[dict]]:
    """Build tables in which each assessor gives every peer the same fixed score.

    These patterns are too rare to appear in randomly generated data.
    """
    ids = {"course_id": 9, "assignment_id": 90}
    score_by_assessor = {1: 10.0, 2: 10.0, 3: 11.0, 4: 0.0, 5: 6.0}
    pairs = list(itertools.permutations(score_by_assessor, 2))
    assessments = [
        make_assessment(assessor, assessee, score_by_assessor[assessor])
        for assessor, assessee in pairs
    ]
    return {
        "assignments": [assignment(id=90, course_id=9, rubric_settings={"id": 900})],
        "rubrics": [rubric(id=900, course_id=9)],
        "peer_reviews": [
            review(*pair, seq=seq, **ids) for seq, pair in enumerate(pairs)
        ],
        "assessment_pages": [page(*assessments, course_id=9, rubric_id=900)],
    }


class _TableGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        events = [self.event(event_id) for event_id in self.ids(260)]
        return {
            "courses": [
                {"id": 1, "name": "A/B, c "},
                {"id": 2, "name": None},
                {"id": 4},
            ],
            "assignments": [
                self.assignment(c, n) for c in (*COURSES, 4) for n in range(3)
            ],
            "rubrics": [
                self.rubric(course, index) for course in COURSES for index in range(3)
            ],
            "assessment_pages": [self.page(page_id) for page_id in self.ids(30)],
            "course_users": [self.enrolment(seq) for seq in self.ids(30)],
            "peer_reviews": [{**self.review(), "seq": seq} for seq in self.ids(220)],
            "submissions": [
                self.submission(course, index, user_id)
                for course in COURSES
                for index in range(3)
                for user_id in USER_IDS
                if self.random() < 0.85
            ],
            "review_events": events + self.choices(events, k=40),
            "api_pages": self.fetches(),
        }

    def ids(self, count: int) -> list[int]:
        return self.sample(range(-(10**12), 10**12), count)

    def maybe(self, value, null_probability: float = 0.1):
        return None if self.random() < null_probability else value

    def text(self) -> str | None:
        return self.maybe(self.choice(TEXTS), 0.2)

    def points(self) -> float | None:
        if self.random() < 0.12:
            return self.choice([None, None, math.nan, math.inf])
        return self.choice(POINTS)

    def person(self) -> int | None:
        return self.maybe(self.choice(USER_IDS), 0.05)

    def course(self) -> int:
        return self.choice([1, *COURSES])

    def time(self):
        days = self.choice([0, 0, 7, 9, 30, 31])
        minutes = self.choice([0, 0, 1, 30, 60, 61])
        return make_timestamp(days=days, minutes=minutes)

    def assignment(self, course: int, index: int) -> dict:
        rubric_settings = [
            {"id": 100 * course},
            {"id": 100 * course + self.randrange(2)},
        ]
        rubric_settings.append(
            self.choice([None, {"id": None}, {"id": 100}, {"id": 100 * course + 2}])
        )
        return {
            "id": 10 * course + index,
            "course_id": course,
            "name": self.text(),
            "rubric_settings": rubric_settings[index],
            "points_possible": self.points(),
            "due_at": self.maybe(self.time(), 0.2),
        }

    def rubric(self, course: int, index: int) -> dict:
        criteria = [
            {"id": criterion_id, "description": self.text(), "points": self.points()}
            for criterion_id in CRITERIA[: 3 if index == 0 else self.randrange(4)]
        ]
        return {
            "id": 100 * course + index,
            "course_id": course,
            "points_possible": 5.0 if index == 0 else self.points(),
            "data": criteria or self.maybe([], 0.5),
        }

    def assessments(self, course: int) -> list[dict] | None:
        def make_items() -> list[dict] | None:
            ids = self.choice(
                [CRITERIA[:3], self.choices(CRITERIA, k=self.randrange(6))]
            )
            return self.maybe(
                [
                    {
                        "criterion_id": i,
                        "points": self.points(),
                        "comments": self.text(),
                    }
                    for i in ids
                ]
            )

        assessments = [
            {
                "assessor_id": self.person(),
                "artifact_id": self.maybe(self.review(course)["asset_id"], 0.05),
                "score": self.points(),
                "data": make_items(),
            }
            for _ in range(self.choice([0, 8, 20]))
        ]
        return self.maybe(assessments)

    def page(self, page_id: int) -> dict:
        course = self.course()
        rubric_id = self.choice([100 * course, 100 * course, 100 * course + 1, 200])
        ids = {"page_id": page_id, "course_id": course, "rubric_id": rubric_id}
        return {**ids, "assessments": self.assessments(course)}

    def enrolment(self, seq: int) -> dict:
        role = self.choice(["student"] * 6 + ["teacher", "Student", None])
        ids = {"seq": seq, "course_id": self.course(), "id": self.choice(USER_IDS)}
        return {
            **ids,
            "name": self.text(),
            "login_id": self.text(),
            "enrollment_type": role,
        }

    def review(self, course: int | None = None) -> dict:
        course = course or self.course()
        index = self.choice([0, 0, 0, 1, 1, 2, 3])
        owner_id = self.choice(USER_IDS)
        asset_assignment_id = (
            10 * course + index if self.random() < 0.9 else self.choice([10, 11, 20])
        )
        return {
            "course_id": course,
            "assignment_id": 10 * course + index if self.random() < 0.97 else 10,
            "user_id": owner_id if self.random() < 0.85 else self.person(),
            "assessor_id": self.person(),
            "asset_id": 100 * asset_assignment_id + owner_id,
            "workflow_state": self.maybe(self.choice(STATES)),
            "fetched_at": self.time(),
        }

    def submission(self, course: int, assignment_index: int, owner_id: int) -> dict:
        comments = [
            {
                "author_id": self.person(),
                "author_name": self.text(),
                "comment": self.text(),
            }
            for _ in range(self.randrange(7))
        ]
        states = [
            "graded",
            "graded",
            "submitted",
            "unsubmitted",
            "pending_review",
            None,
        ]
        return {
            "id": 100 * (10 * course + assignment_index) + owner_id,
            "course_id": course,
            "assignment_id": 10 * course + assignment_index,
            "user_id": owner_id,
            "score": self.points(),
            "workflow_state": self.choice(states),
            "submitter": self.maybe({"name": self.text()}),
            "submission_comments": self.maybe(comments),
            "seq": self.randrange(4),
        }

    def event(self, event_id: int) -> dict:
        state = self.choice(
            ["assigned", "assigned", "completed", "completed", "deleted"]
        )
        timestamps = {"event_time": self.time(), "sent_at": self.time()}
        return {
            **self.review(),
            "event_id": event_id,
            "workflow_state": state,
            **timestamps,
        }

    def fetches(self) -> list[dict]:
        requests = [
            request for course in range(1, 21) for request in self.responses(course)
        ]
        attempts = [
            self.attempt(request)
            for request in requests
            for _ in range(self.choice([1, 2, 2, 3]))
        ]
        return [
            {**row, "fetch_id": i} for row, i in zip(attempts, self.ids(len(attempts)))
        ]

    def responses(self, course: int):
        def paginate(endpoint: str, page_count: int, make_body, **ids):
            for page_no in range(1, page_count + 1):
                if self.random() < 0.97:
                    request = {
                        "endpoint": endpoint,
                        "course_id": course,
                        "page_no": page_no,
                    }
                    yield {**request, **ids, "make": make_body}

        def list_factory(make_record):
            return lambda: [make_record() for _ in range(self.choice([0, 5, 9]))]

        yield from paginate("course", 1, lambda: {"name": self.text()})
        yield from paginate("users", 2, list_factory(lambda: self.enrolment(0)))
        for index in range(3):
            assignment_key = {"assignment_id": 10 * course + index}
            body = {
                **self.rubric(course, index),
                "assessments": self.assessments(course),
            }
            for assessment in body["assessments"] or []:
                for item in assessment["data"] or []:
                    item["points"] = self.choice(
                        [item["points"]] * 5 + [3, "5", "NaN", True]
                    )
            yield from paginate("rubric", 1, body.copy, rubric_id=body["id"])
            yield from paginate(
                "assignment", 1, self.assignment(course, index).copy, **assignment_key
            )
            yield from paginate(
                "peer_reviews",
                3,
                list_factory(lambda: self.review(course)),
                **assignment_key,
            )
            yield from paginate(
                "submissions",
                2,
                list_factory(lambda: self.submission(course, 0, 1)),
                **assignment_key,
            )

    def attempt(self, request: dict) -> dict:
        json_options = {
            "indent": self.choice([None, 1]),
            "ensure_ascii": self.random() < 0.5,
        }
        body = json.dumps(self.thinned(request["make"]()), default=str, **json_options)
        status = 200
        if self.random() < 0.18:
            malformed_bodies = [
                None,
                "",
                "<html>",
                "null",
                "7",
                body[:-1],
                body + "x",
                f"{body},{body}",
            ]
            body = self.choice(
                [*malformed_bodies, "{}" if body.startswith("[") else "[]"]
            )
        elif self.random() < 0.08:
            status = self.choice([None, 404, 500])
        else:
            body = self.choice(["", " \n"]) + body + self.choice(["", "\r\n"])
        return {**request, "status": status, "fetched_at": self.time(), "body": body}

    def thinned(self, value):
        """Convert a value to its API payload form, randomly dropping a few fields."""
        if isinstance(value, list):
            return [self.thinned(element) for element in value]
        if not isinstance(value, dict):
            return 1e3 if value == math.inf else value
        retained_fields = {
            key: field for key, field in value.items() if self.random() > 0.03
        }
        return {
            key.replace("submitter", "user"): self.thinned(retained_fields[key])
            for key in retained_fields
        }
