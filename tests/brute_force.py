"""Plain-Python reference implementations of the order-sensitive rules, used to verify the Spark versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

from tests.odd_rows import CLASSES

PROMPT_ORDER = ["i", "you", "my", "friend", "go", "school", "at", "12"]


def deduplicate_and_sort(
    rows: list[dict], time_column: str, id_column: str
) -> list[dict]:
    return sorted(
        {row[id_column]: row for row in rows}.values(),
        key=lambda row: (row[time_column], row[id_column]),
    )


def compute_gesture_results(
    frames: list[dict], predictions: dict[int, str] | None = None
) -> dict[str, list[tuple]]:
    """Compute windows, clips, debounced words, phrases and live words. ``predictions`` override the logged scores."""
    results = defaultdict(list)
    frames_by_camera = defaultdict(list)
    for frame in deduplicate_and_sort(frames, "captured_at", "frame_id"):
        frames_by_camera[frame["camera_id"]].append(frame)
    for camera, camera_frames in frames_by_camera.items():
        window, start, clip = [], None, []
        previous, repeats, words, trace = None, 0, [], []
        for frame in camera_frames:
            frame_id = frame["frame_id"]
            key = frame["key_press"]
            landmarks = _numbers(
                [
                    point and point[axis]
                    for point in frame["landmarks"] or []
                    for axis in "xyz"
                ],
                63,
            )
            window = [*window, (frame_id, landmarks)][-30:] if landmarks else []
            if len(window) == 30:
                results["windows"].append(
                    (frame_id, camera, window[0][0], [values for _, values in window])
                )

            start, clip = (
                (start, [*clip, landmarks]) if start and landmarks else (None, [])
            )
            if len(clip) == 30:
                if start["gesture"] is not None:
                    results["clips"].append(
                        (
                            start["frame_id"],
                            camera,
                            start["gesture"],
                            start["captured_at"],
                            clip,
                        )
                    )
                start, clip = None, []
            if key == "start" and not start:
                start = frame

            scores = _numbers(frame["scores"] or [], 8)
            logged_prediction = scores and CLASSES[scores.index(max(scores))]
            if predicted := (
                logged_prediction if predictions is None else predictions.get(frame_id)
            ):
                trace.append(predicted)
                previous, repeats = predicted, (
                    repeats + 1 if predicted == previous else 0
                )
                if repeats and repeats % 5 == 0:
                    results["debounce"].append(
                        (frame_id, camera, frame["captured_at"], predicted, repeats + 1)
                    )
                    words += [predicted] if words[-1:] != [predicted] else []
            if key == "flush":
                prompt = "fix: " + " ".join(
                    word for word in PROMPT_ORDER if word in words
                )
                results["phrases"].append((frame_id, camera, " ".join(words), prompt))
                results["traces"].append((frame_id, len(trace), trace))
                trace = []
            words = {"flush": [], "undo": words[:-1]}.get(key, words)
        results["live_words"].append((camera, len(words), " ".join(words[-10:])))
    return results


def compute_game_results(events: list[dict]) -> dict[str, list[tuple]]:
    """Compute login outcomes, round results, leaderboards and room status changes."""
    results = defaultdict(list)
    active_names = set()
    rounds = []
    open_rounds = {}
    rooms = defaultdict(
        lambda: {"players": set(), "ready": set(), "scores": {}, "status": "waiting"}
    )
    for event in deduplicate_and_sort(events, "event_ts", "event_id"):
        event_type = event["event_type"]
        player = event["player"]
        event_ts = event["event_ts"]
        name = (player or "").strip().lower()
        if event_type == "login":
            outcome = (
                "empty_name"
                if not name
                else "name_in_use" if name in active_names else "accepted"
            )
            results["logins"].append((event["event_id"], name, outcome))
            active_names.add(name)
        elif event_type == "disconnect":
            active_names.discard(name)
        elif event_type in ("start", "answer") and player is not None:
            current_round = open_rounds.get(player)
            if current_round and event_ts - current_round["at"] < dt.timedelta(
                seconds=60
            ):
                current_round["cut_short"] = event_type == "start"
                current_round["answers"] += [event] if event_type == "answer" else []
            if event_type == "start":
                rounds.append(
                    {
                        "id": event["event_id"],
                        "player": player,
                        "at": event_ts,
                        "answers": [],
                        "cut_short": False,
                    }
                )
                open_rounds[player] = rounds[-1]
        elif event["room"] is not None:
            room = rooms[event["room"]]
            status = _apply_room_event(room, event)
            if status != room["status"]:
                room["status"] = status
                counts = len(room["players"]), len(room["ready"])
                results["ready_check"].append(
                    (event["event_id"], event["room"], event_ts, status, *counts)
                )

    for game_round in rounds:
        answers = [
            answer
            for answer in game_round["answers"]
            if None not in (answer["guess"], answer["word"])
        ]
        score = 10 * sum(
            answer["guess"].strip().lower() == answer["word"].lower()
            for answer in answers
        )
        level = "Hard" if score >= 100 else "Medium" if score >= 50 else "Easy"
        summary = len(game_round["answers"]), score, level, game_round["cut_short"]
        results["rounds"].append(
            (game_round["id"], game_round["player"], game_round["at"], *summary)
        )
    for name, room in rooms.items():
        ranked = sorted(room["scores"].items(), key=lambda item: (-item[1], item[0]))
        results["leaderboard"] += [
            (name, *item, position) for position, item in enumerate(ranked, start=1)
        ]
    return results


def compute_attendance_results(requests: list[dict]) -> dict[str, list[tuple]]:
    """Compute registration outcomes, scan results, deletion reports and the final set of users."""
    results = defaultdict(list)
    users = {}
    log_counts = Counter()
    sample_counts = Counter()
    last_user_no = 0
    for request in deduplicate_and_sort(requests, "requested_at", "request_id"):
        request_id = request["request_id"]
        request_type = request["request_type"]
        user_id = request["user_id"]
        if request_type == "register":
            name = request["user_name"]
            email = request["email"]
            email_taken = email in (user[2] for user in users.values())
            outcome = (
                "missing_field"
                if None in (name, email)
                else "email_taken" if email_taken else "accepted"
            )
            if outcome == "accepted":
                users[request_id], last_user_no = (
                    request_id,
                    name,
                    email,
                    request["requested_at"],
                ), last_user_no + 1
            user_no = last_user_no if outcome == "accepted" else None
            results["registrations"].append((request_id, name, email, outcome, user_no))
        elif (
            request_type == "enrol"
            and user_id in users
            and len(request["image"] or b"") == 64
        ):
            sample_counts[users[user_id][1]] += 1
        elif (
            request_type == "log"
            and user_id is not None
            and request["log_type"] in ("IN", "OUT", None)
        ):
            log_counts[user_id] += 1
        elif request_type == "delete":
            user = users.pop(user_id, None)
            deleted_counts = log_counts.pop(user_id, 0), (
                sample_counts.pop(user[1], 0) if user else 0
            )
            results["deletions"].append(
                (request_id, user_id, user is not None, *deleted_counts)
            )
        elif request_type == "scan":
            matches = [
                ("recognized", face_no, user[0], user[1])
                for face_no, face in enumerate(request["faces"] or [], start=1)
                if face and (face["prob"] or 0) >= 0.85 and face["name"] != "unknown"
                for user in users.values()
                if user[1] == face["name"]
            ]
            results["scans"].append(
                (request_id, *min(matches, default=("unrecognized", None, None, None)))
            )
    results["users"] = list(users.values())
    return results


def _apply_room_event(room: dict, event: dict) -> str:
    """Update the room's members and scores in place and return its next status."""
    event_type = event["event_type"]
    player = event["player"]
    if event_type == "reset":
        return "waiting"
    if player is None or event_type not in ("join", "ready", "leave", "score"):
        return room["status"]
    if event_type == "score":
        room["scores"][player] = event["score"] or 0
        return room["status"]
    if event_type == "join":
        room["players"].add(player)
        room["scores"][player] = 0
    elif event_type == "ready":
        room["ready"].add(player)
    else:
        room["players"].discard(player)
        room["ready"].discard(player)
        room["scores"].pop(player, None)
    return (
        "started" if 0 < len(room["players"]) == len(room["ready"]) else room["status"]
    )


def _numbers(values: list, length: int) -> list[float] | None:
    return (
        values
        if len(values) == length
        and all(v is not None and not math.isnan(v) for v in values)
        else None
    )
