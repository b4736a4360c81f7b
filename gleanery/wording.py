"""Folder names, markers and messages of the catalog format. Consumers match these strings exactly."""

# Output folders for documents and record files, relative to the harvest root.
DOCUMENT_FOLDER = "doc"
RECORD_FOLDER = "metadato"

# Separators for multi-valued catalog fields.
AUTHOR_SEPARATOR = "- "
COLLECTION_SEPARATOR = ", "

# Worksheet placeholders for missing values.
NOT_AVAILABLE = "No disponible"
NO_RECORD_PATH = "sin meta ruta"

# Attachment download status messages.
ALREADY_STORED = "Archivo ya existente"
DOWNLOAD_FAILED = "Error en la descarga"
DOWNLOAD_FAILED_PATH = "no se pudo descargar el archivo"
DOWNLOADED_OF = "descargados de"
UNKNOWN_SIZE = "tamaño desconocido"

# Worksheet headers: the catalog's scalar columns, then a group of columns per attachment field.
SHEET_HEADERS = {
    "item_index": "Indice",
    "identifier": "dc.identifier",
    "title": "Titulo",
    "authors": "Autores",
    "abstract": "Abstract",
    "collections": "Coleccion",
    "date_issued": "dc.date.issued",
    "listing_url": "URL_Base",
    "item_url": "Url_Repo",
    "uri": "DOI",
    "metadata_path": "Metadato",
}
ATTACHMENT_HEADERS = {
    "path": "Href_doc",
    "ext": "ext_doc",
    "url": "doc_urls",
    "status": "stat_doc",
}
MAX_SHEET_ATTACHMENTS = 30
