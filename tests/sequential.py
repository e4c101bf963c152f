"""A plain-Python model of change requests applied strictly one at a time.

It serves as the brute-force reference for the batch operators: every request looks at
the tables exactly as the requests before it left them.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections import Counter

import pyarrow.parquet as pq


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def add_months(day: dt.date, months: int) -> dt.date:
    m = day.month - 1 + months
    year, month = day.year + m // 12, m % 12 + 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def long(value, limit=255) -> bool:
    return value is not None and len(value) > limit


def simulate(folder: str, actions=None, as_of=dt.date(2025, 1, 1)):
    listeners = {r["userid"]: dict(r) for r in load(folder, "listeners")}
    artists = {r["artistid"]: dict(r) for r in load(folder, "artists")}
    albums = {r["albumid"]: dict(r) for r in load(folder, "albums")}
    tracks = {r["trackid"]: dict(r) for r in load(folder, "tracks")}
    playlists = {r["playlistid"]: dict(r) for r in load(folder, "playlists")}
    likes = [dict(r) for r in load(folder, "track_likes")]
    payments = [dict(r) for r in load(folder, "payments")]
    subscriptions = [dict(r) for r in load(folder, "subscriptions")]
    plans = {r["subscription_plan_id"] for r in load(folder, "subscription_plans")}
    base = {
        "like": max((r["likeid"] for r in likes), default=0),
        "payment": max((r["payment_id"] for r in payments), default=0),
        "playlist": max(playlists, default=0),
        "artist": max(artists, default=0),
        "album": max(albums, default=0),
    }
    pairs = Counter((r["userid"], r["trackid"]) for r in likes if r["userid"] is not None and r["trackid"] is not None)
    album_refs = Counter(t["albumid"] for t in tracks.values() if t["albumid"] is not None)
    artist_refs = Counter(t["artistid"] for t in tracks.values() if t["artistid"] is not None)
    artist_refs.update(a["artistid"] for a in albums.values() if a["artistid"] is not None)

    out = {}
    reqs = sorted(load(folder, "change_requests"), key=lambda r: r["request_seq"])
    for r in reqs:
        a, seq = r["action"], r["request_seq"]
        if actions is not None and a not in actions:
            continue
        u, t = r["user_id"], r["track_id"]
        res = {"action": a}
        if a == "add_like":
            if u is not None and t is not None and pairs[(u, t)] > 0:
                res["outcome"] = "exists"
            elif (u is not None and u not in listeners) or (t is not None and t not in tracks):
                res["outcome"] = "rejected"
            else:
                res.update(outcome="inserted", likeid=base["like"] + seq)
                likes.append({"likeid": base["like"] + seq, "userid": u, "trackid": t})
                if u is not None and t is not None:
                    pairs[(u, t)] += 1
        elif a == "remove_like":
            n = 0
            if u is not None and t is not None:
                n = pairs[(u, t)]
                if n:
                    likes = [x for x in likes if not (x["userid"] == u and x["trackid"] == t)]
                    pairs[(u, t)] = 0
            res.update(outcome="removed" if n else "not_found", removed=n)
        elif a == "process_payment":
            if (u is not None and u not in listeners) or long(r["method"], 50):
                res["outcome"] = "rejected"
            else:
                known = r["plan_id"] in plans
                pid = base["payment"] + seq
                payments.append({"payment_id": pid, "user_id": u, "amount": r["amount"], "date": as_of,
                                 "subscription_plan_id": r["plan_id"] if known else None, "method": r["method"]})
                res["payment_id"] = pid
                if known:
                    end = add_months(as_of, 12)
                    subscriptions.append({"user_id": u, "plan_id": r["plan_id"], "start_date": as_of, "end_date": end})
                    res.update(outcome="Payment accepted and subscription updated.", subscription_end=end)
                else:
                    res["outcome"] = "Payment accepted but the plan was not found."
        elif a == "create_album":
            art = r["artist_id"]
            if (art is not None and art not in artists) or long(r["title"]) or long(r["genre"]):
                res["outcome"] = "rejected"
            else:
                aid = base["album"] + seq
                albums[aid] = {"albumid": aid, "title": r["title"], "artistid": art, "genre": r["genre"], "releasedate": r["date_arg"]}
                if art is not None:
                    artist_refs[art] += 1
                res.update(outcome="inserted", new_id=aid)
        elif a == "create_artist":
            if long(r["name"]) or long(r["genre"]):
                res["outcome"] = "rejected"
            else:
                aid = base["artist"] + seq
                artists[aid] = {"artistid": aid, "name": r["name"], "genre": r["genre"]}
                res.update(outcome="inserted", new_id=aid)
        elif a == "delete_album":
            b = r["album_id"]
            if b is None or b not in albums:
                res["outcome"] = "not_found"
            elif album_refs[b] > 0:
                res["outcome"] = "rejected"
            else:
                art = albums.pop(b)["artistid"]
                if art is not None:
                    artist_refs[art] -= 1
                res["outcome"] = "deleted"
        elif a == "delete_artist":
            art = r["artist_id"]
            if art is None or art not in artists:
                res["outcome"] = "not_found"
            elif artist_refs[art] > 0:
                res["outcome"] = "rejected"
            else:
                artists.pop(art)
                res["outcome"] = "deleted"
        elif a == "update_user_email":
            if u is None or u not in listeners:
                res["outcome"] = "not_found"
            elif long(r["email"]):
                res["outcome"] = "rejected"
            else:
                listeners[u]["email"] = r["email"]
                res.update(outcome="updated", email=r["email"])
        elif a == "update_playlist_title":
            p = r["playlist_id"]
            if p is None or p not in playlists:
                res["outcome"] = "not_found"
            elif long(r["title"]):
                res["outcome"] = "rejected"
            else:
                playlists[p]["title"] = r["title"]
                res.update(outcome="updated", title=r["title"])
        elif a == "create_playlist":
            if (u is not None and u not in listeners) or long(r["title"]):
                res["outcome"] = "rejected"
            else:
                pid = base["playlist"] + seq
                playlists[pid] = {"playlistid": pid, "userid": u, "title": r["title"], "creationdate": r["date_arg"]}
                res.update(outcome="inserted", new_id=pid)
        elif a == "add_track_to_album":
            b = r["album_id"]
            if t is None or t not in tracks:
                res["outcome"] = "not_found"
            elif b is not None and b not in albums:
                res["outcome"] = "rejected"
            else:
                old = tracks[t]["albumid"]
                if old is not None:
                    album_refs[old] -= 1
                if b is not None:
                    album_refs[b] += 1
                tracks[t]["albumid"] = b
                res.update(outcome="updated", albumid=b)
        out[seq] = res
    tables = {
        "listeners": list(listeners.values()), "artists": list(artists.values()), "albums": list(albums.values()),
        "tracks": list(tracks.values()), "playlists": list(playlists.values()), "track_likes": likes,
        "payments": payments, "subscriptions": subscriptions,
    }
    return out, tables
