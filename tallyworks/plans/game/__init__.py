"""Multiplayer word game pipelines: logins, timed rounds and rooms."""
