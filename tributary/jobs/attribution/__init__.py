"""CSV exports of app installs, in-app events and uninstalls."""
