"""Jobs for survey responses, delivered as zipped exports or nested form pages."""
