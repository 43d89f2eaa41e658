"""An attendance kiosk: users, face samples, scans and the clock-in log."""
