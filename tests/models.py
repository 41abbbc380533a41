"""Plain Python reference implementations that process one record at a time."""

from tests.made_up import profile


class ReferenceService:
    """Replay students and enrollments in arrival order. `changelog` holds (seq, enrollment ID, profile or None)."""

    def __init__(self, history: list[dict]):
        self.students = {}
        self.enrollments = {}
        self.profiles = {}
        self.serving = {}
        self.changelog = []
        for seq, record in enumerate(history):
            if "enrollment_id" in record:
                affected_ids = [
                    self._offer(self.enrollments, record["enrollment_id"], record)
                ]
            else:
                student_id = self._offer(self.students, record["student_id"], record)
                affected_ids = sorted(
                    key
                    for key, row in self.enrollments.items()
                    if row["student_id"] == student_id
                )
            for enrollment_id in affected_ids:
                self._emit(seq, enrollment_id)

    @staticmethod
    def _offer(table: dict, key: str, record: dict) -> str:
        if key not in table or (record["updated_at"] or 0) >= (
            table[key]["updated_at"] or 0
        ):
            table[key] = record
        return key

    def _emit(self, seq: int, key: str) -> None:
        student_id = self.enrollments[key]["student_id"]
        if student_id in self.students:
            self.profiles[key] = self.serving[student_id] = profile(
                self.students[student_id], self.enrollments[key]
            )
            self.changelog.append((seq, key, self.profiles[key]))
        elif self.profiles.pop(key, None):
            self.changelog.append((seq, key, None))


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]
