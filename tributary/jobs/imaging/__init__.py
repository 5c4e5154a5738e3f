"""Medical imaging archive jobs for studies, series, instances and image files."""
