"""Point datasets: hazardous industrial sites (Seveso) and tourist places."""
