"""Writers for graph lists, N-Quads folders, page documents and site reports."""
